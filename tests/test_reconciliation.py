from tests.support import (
    NOW,
    NOW_MS,
    assert_same_rows,
    payload_element,
    envelope_json,
    make_df,
    record,
)
from ticklane import schemas
from ticklane.operators.reconciliation import reconcile_topic_with_table


def test_detects_missing_record_when_duplicate_makes_counts_match(spark):
    duplicate = payload_element("A", 1)
    missing = payload_element("A", 2)
    values = [
        envelope_json(NOW_MS, duplicate),
        envelope_json(NOW_MS, missing),
        "{}",
        "no envelope",
    ]
    records_df = make_df(
        spark, map(record, range(4), values), schemas.TOPIC_RECORD_SCHEMA
    )
    table_df = make_df(
        spark,
        [(NOW_MS, [duplicate]), (NOW_MS, [duplicate]), (None, None)],
        schemas.ENVELOPE_SCHEMA,
    )
    assert_same_rows(
        reconcile_topic_with_table(records_df, table_df),
        [(NOW, 2, 2, 1, 1), (None, 1, 1, 0, 0)],
    )
