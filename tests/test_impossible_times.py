"""A receive time that is no instant must not stop a job. The envelopes are made up for the test."""

import pytest

from tests.support import (
    NOW_MS,
    assert_same_rows,
    payload_element,
    envelope_json,
    record,
    write_capture,
)
from ticklane import plans


def test_invalid_timestamp_is_kept_in_quotes_but_skipped_in_minute_prices(
    spark, tmp_path, caplog
):
    message = envelope_json(2**63 - 1, payload_element("A", 1, NOW_MS))
    capture_path = write_capture(tmp_path, topic_records=[record(0, message)])
    queries = plans.get_named_queries()
    quotes_df = queries["stream_latest_quotes"](spark, capture_path)
    assert_same_rows(quotes_df.select("symbol", "t_ms"), [("A", 2**63 - 1)])
    assert queries["stream_minute_prices"](spark, capture_path).isEmpty()
    assert "1 ticks were set aside" in caplog.text
