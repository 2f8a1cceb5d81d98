"""Replay recorded messages in timestamp order."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklane.sources.topic import FolderTopic


def split_at(
    df: DataFrame, timestamp_ms: Column, boundaries: Sequence[int]
) -> list[DataFrame]:
    """Split rows into half-open time ranges at ``boundaries``. Null timestamps go in the first."""
    if not boundaries:
        return [df]
    middle_dfs = [
        df.filter((timestamp_ms >= start) & (timestamp_ms < end))
        for start, end in pairwise(boundaries)
    ]
    return [
        df.filter(timestamp_ms.isNull() | (timestamp_ms < boundaries[0])),
        *middle_dfs,
        df.filter(timestamp_ms >= boundaries[-1]),
    ]


def replay_in_batches(
    records_df: DataFrame, topic: FolderTopic, quantiles: Sequence[float]
) -> Iterator[int]:
    """Append records to ``topic`` in batches split at time ``quantiles``, yielding each index."""
    sent_ms = F.unix_millis("msg_timestamp")
    batch_starts = (
        records_df.agg(F.percentile_approx(sent_ms, [0.0, *quantiles])).first()[0] or []
    )
    for batch_index, batch_df in enumerate(
        split_at(records_df, sent_ms, sorted(set(batch_starts))[1:])
    ):
        batch_df.write.mode("append").parquet(topic.path)
        yield batch_index
