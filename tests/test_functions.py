import math
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import make_df, collect_rows
from ticklane.functions import numbers, times
from ticklane.functions.lake_paths import Layout


def evaluate(spark, expression, values, data_type="STRING"):
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return [value for (value,) in collect_rows(df.select(expression))]


def test_decimal_numbers_allow_sign_exponent_and_surrounding_spaces(spark):
    expected = {
        "1.5": 1.5,
        " -2 ": -2,
        "+3": 3,
        ".5": 0.5,
        "5.": 5,
        "1E-2": 0.01,
        "0": 0,
    }
    assert evaluate(spark, numbers.decimal_number("x"), expected) == list(
        expected.values()
    )


def test_invalid_decimal_strings_parse_to_null(spark):
    texts = [
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "-1e999",
        "1,204.50",
        "1 2",
    ]
    texts += ["1.2.3", "--", "1e", ".", "1d", "1f", "0x1p3", "1\n", "\t1", "١٢"]
    assert evaluate(spark, numbers.decimal_number("x"), texts) == [None] * len(texts)


def test_whole_numbers_are_64_bit_integers(spark):
    expected = {
        "12": 12,
        "-1": -1,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.0": None,
    }
    assert evaluate(spark, numbers.whole_number("x"), expected) == list(
        expected.values()
    )


@pytest.mark.parametrize("read", [numbers.decimal_number, numbers.whole_number])
def test_strict_parsing_rejects_malformed_text_but_allows_null(spark, read):
    assert evaluate(spark, read("x", strict=True), ["7", None]) == [7, None]
    with pytest.raises(PySparkException, match="'NaN' is not"):
        make_df(spark, [("NaN",)], "x STRING").select(read("x", strict=True)).collect()


def test_undefined_arithmetic_is_null(spark):
    expected = {
        (2, 4): (math.log(2), 100),
        (-2, -4): (math.log(2), 100),
        (2, 0): (None, -100),
        (2, -4): (None, -300),
        (0, 4): (None, None),
        (None, 1): (None, None),
    }
    pairs_df = make_df(spark, expected, "a DOUBLE, b DOUBLE")
    result_df = pairs_df.select(
        numbers.log_return("a", "b"), numbers.percent_change("a", "b")
    )
    assert collect_rows(result_df) == list(expected.values())


def test_time_buckets_round_down_and_are_null_out_of_range(spark):
    max_ms = times.epoch_millis(datetime.max)
    values = [-1, 59_999, max_ms, max_ms + 1, -(2**63)]
    assert evaluate(
        spark, times.bucket_of_millis("x", times.MINUTE), values, "BIGINT"
    ) == [
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
        datetime(1970, 1, 1, tzinfo=UTC),
        datetime(9999, 12, 31, 23, 59, tzinfo=UTC),
        None,
        None,
    ]


def test_time_labels_ignore_session_time_zone(spark):
    ny_spark = spark.newSession()
    ny_spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    # 02:30 falls in New York's daylight saving time gap on this date.
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 250_000, UTC),
        datetime(1, 1, 1, 0, 0, 1, 5, UTC),
    ]
    labels = F.struct(times.format_iso("x"), times.hour_label("x"), times.utc_date("x"))
    assert [
        tuple(row.values())
        for row in evaluate(ny_spark, labels, timestamps, "TIMESTAMP")
    ] == [
        ("2025-03-09T02:30:00.250000Z", 2025030902, date(2025, 3, 9)),
        ("0001-01-01T00:00:01.000005Z", 1010100, date(1, 1, 1)),
    ]


def test_lake_partition_paths_use_local_time(spark):
    received_ms = [times.epoch_millis(datetime(2024, 1, 1, 0, 7))]
    assert evaluate(spark, Layout().folder_for("x"), received_ms, "BIGINT") == [
        "year=2023/month=12/day=31/hour=19/minute=05"
    ]
    assert evaluate(
        spark, Layout(times.HOUR, "UTC").folder_for("x"), received_ms, "BIGINT"
    ) == ["year=2024/month=01/day=01/hour=00/minute=00"]


def test_start_time_is_parsed_only_from_valid_partition_paths(spark):
    start = datetime(2024, 1, 1, 0, 5, tzinfo=UTC)
    expected = {
        "raw/2023/12/31/19/05/a.json": start,
        "raw/year=2023/month=12/day=31/hour=19/minute=05/a.json": start,
        "raw/year=2023/12/31/19/05/a.json": None,
        "raw/2023/02/30/19/05/a.json": None,
        "raw/a.json": None,
    }
    assert evaluate(spark, Layout().folder_start("x"), expected) == list(
        expected.values()
    )


def test_partition_interval_must_be_whole_minutes():
    with pytest.raises(ValueError):
        Layout(timedelta(seconds=90))
