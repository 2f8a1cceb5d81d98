"""Interleave sources in proportion to target weights using Pfair scheduling.

Each source is a stream of shuffled documents, split into fixed-size blocks. For a source with a
share w of the total weight, block k (zero-based) is released at slot floor(k / w) and due before
slot ceil((k + 1) / w). Earliest-deadline-first scheduling meets all deadlines, so after any t slots
each source's block count is within one of w * t. See Baruah et al., "Proportionate Progress"
(Algorithmica, 1996).

With integer weights the schedule repeats after a *cycle* of sum(weights) slots. It depends only on
the weights, so each block's slot can be derived arithmetically. A long cycle is split into
*periods* that are scheduled by separate tasks. Each period carries over the pending blocks of the
previous one, so splitting does not change any slot assignment.
"""

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklane.functions.columns import ColumnOrName, to_column
from ticklane.llm.joins import broadcast_if_small, get_shuffle_partitions
from ticklane.session import create_small_dataframe
from ticklane.sources import scratch

BLOCK_SIZE = 8192
# Limits both the number of slots scheduled or broadcast at once and the number of sources.
MAX_PERIOD = 100_000

Source = str | None


class ScheduledBlock(NamedTuple):
    """The ``turn``-th block of a source in a cycle, with its scheduling window and assigned slot."""

    source: Source
    turn: int
    release: int
    deadline: int
    slot: int


class Period(NamedTuple):
    """A slot range and the sources (by index in sorted order) with a pending block at its start."""

    start: int
    stop: int
    carried: list[int]


@dataclass(frozen=True)
class Mixture:
    """Positive integer ``weights`` by source, for a stream of ``n_slots`` blocks."""

    weights: Mapping[Source, int]
    n_slots: int

    def __post_init__(self):
        if not all(
            isinstance(weight, int) and weight > 0 for weight in self.weights.values()
        ):
            raise ValueError("weights must be positive whole numbers")

    @classmethod
    def longest(
        cls, weights: Mapping[Source, int], block_counts: Mapping[Source, int]
    ) -> "Mixture":
        """Build a mixture that ends as soon as any source is exhausted."""
        cycle = sum(weights.values())
        slot_limits = (
            block_counts.get(source, 0) * cycle // weight
            for source, weight in weights.items()
        )
        return cls(weights, min(slot_limits, default=0))

    @classmethod
    def tempered(
        cls, block_counts: Mapping[Source, int], exponent: float = 0.5
    ) -> "Mixture":
        """Build a mixture that downsamples larger-than-average sources.

        A source of r times the mean size gets a weight of ``r ** exponent`` times the mean if r > 1.
        Smaller sources are used for exactly one epoch, so a tiny source cannot end the mixture early.
        """
        mean = sum(block_counts.values()) / max(1, len(block_counts))
        quotas = {
            s: min(n, round(mean * (n / mean) ** exponent))
            for s, n in block_counts.items()
            if n
        }
        return cls(quotas, sum(quotas.values()))

    @property
    def cycle(self) -> int:
        return sum(self.weights.values())

    @property
    def period(self) -> int:
        return min(self.cycle, MAX_PERIOD)

    def turns(self, period: Period | None = None) -> Iterator[ScheduledBlock]:
        """Schedule a period or the full cycle, earliest deadline first, breaking ties by source."""
        cycle, (sources, weights) = self.cycle, self._sorted()
        start, stop, carried = period or Period(0, cycle, [])
        next_turns = [-(-start * weight // cycle) for weight in weights]
        for i in carried:
            next_turns[i] -= 1
        release_queue = sorted(
            (turn * cycle // weights[i], i, turn) for i, turn in enumerate(next_turns)
        )
        ready_queue = []
        for slot in range(start, stop):
            while release_queue and release_queue[0][0] <= slot:
                release, i, turn = heapq.heappop(release_queue)
                deadline = -(-(turn + 1) * cycle // weights[i])
                heapq.heappush(ready_queue, (deadline, i, turn, release))
            deadline, i, turn, release = heapq.heappop(ready_queue)
            yield ScheduledBlock(sources[i], turn, release, deadline, slot)
            heapq.heappush(
                release_queue, ((turn + 1) * cycle // weights[i], i, turn + 1)
            )

    def periods(self) -> Iterator[Period]:
        """Yield the periods of one cycle, up to ``n_slots``, without scheduling them.

        The backlog after each slot depends only on release times. The blocks carried over to the
        next period are those with the latest deadlines, subject to those backlog sizes.
        """
        cycle = self.cycle
        weights = np.array(self._sorted()[1], object)
        end, carried = min(cycle, self.n_slots), []
        for start in range(0, end, MAX_PERIOD):
            stop = min(start + MAX_PERIOD, end)
            yield Period(start, stop, carried)
            backlog = len(carried) + np.cumsum(
                _count_releases_per_slot(weights, start, stop) - 1
            )
            carry_limits = np.minimum.accumulate(backlog[::-1])[::-1]
            turns = stop * weights // cycle
            releases = turns * cycle // weights
            deadlines = -(-(turns + 1) * cycle // weights)
            is_unscheduled = (releases >= start) | np.isin(
                np.arange(len(weights)), carried
            )
            pending = []
            for i in sorted(
                np.flatnonzero(is_unscheduled & (releases < stop)), key=releases.item
            ):
                heapq.heappush(pending, (deadlines[i], int(i)))
                if len(pending) > carry_limits[max(0, releases[i] - start)]:
                    heapq.heappop(pending)
            carried = sorted(i for _, i in pending)

    def _sorted(self) -> tuple[list[Source], list[int]]:
        sources = sorted(self.weights, key=lambda source: (source is not None, source))
        return sources, [self.weights[source] for source in sources]


def count_blocks_per_source(
    documents: DataFrame, size: ColumnOrName | None = None, block_size: int = BLOCK_SIZE
) -> dict[Source, int]:
    """Count each source's blocks, including a partial last block. See ``interleave`` for sizes."""
    totals = (
        documents.groupBy("source")
        .agg(F.sum(_document_size(size)))
        .limit(MAX_PERIOD + 1)
        .collect()
    )
    if len(totals) > MAX_PERIOD:
        raise ValueError(f"the documents have more than {MAX_PERIOD} sources")
    return {source: -(-total // block_size) for source, total in totals}


def interleave(
    documents: DataFrame,
    mixture: Mixture,
    size: ColumnOrName | None = None,
    block_size: int = BLOCK_SIZE,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document span within a block, with that block's position in the mixture.

    The columns are ``doc_id``, ``source`` and its target ``share``, ``epoch``, the span's ``start``
    and ``length``, its ``offset`` in the ``block`` of its source, and the block's ``release``,
    ``deadline`` and ``slot``. Sorting by slot and offset gives the mixed stream. Sizes are in
    characters of ``text`` unless ``size`` gives another measure, such as tokens.

    Every document has at least one row. The last three columns are null for unused spans, including
    those of sources without a weight. An exhausted source is reshuffled and repeated, for up to
    ``epochs`` passes in total, after which its slots stay empty. Null is treated as a regular
    source. A null, zero or negative size gives one span of length 0, a long document spans multiple
    blocks, and duplicate rows are placed consecutively. The result does not depend on partitioning.
    """
    spark = documents.sparkSession
    cycle = mixture.cycle
    doc_sizes = documents.select("doc_id", "source", _document_size(size).alias("size"))
    doc_epochs = scratch.pin(doc_sizes).withColumn(
        "epoch", F.explode(F.lit(list(range(epochs))))
    )
    last_block = f"(ahead + greatest(size, 1) - 1) div {block_size}"
    spans = (
        _with_stream_offset(doc_epochs, seed)
        .selectExpr(
            "*", f"explode(sequence(ahead div {block_size}, {last_block})) AS block"
        )
        .withColumn("begin", F.greatest("ahead", F.col("block") * block_size))
        .withColumn(
            "end", F.least(F.expr("ahead + size"), (F.col("block") + 1) * block_size)
        )
    )

    weights = create_small_dataframe(
        spark, list(mixture.weights.items()), "weighted string, weight long"
    )
    schedule = _build_schedule_table(spark, mixture)
    scheduled_spans = (
        spans.join(F.broadcast(weights), F.expr("source <=> weighted"), "left")
        .join(schedule, F.expr("source <=> served AND block % weight = turn"), "left")
        .withColumn("origin", F.expr(f"block div weight * {cycle}"))
        .withColumn(
            "origin", F.expr(f"if(origin + slot < {mixture.n_slots}, origin, NULL)")
        )
    )
    return scheduled_spans.filter("epoch = 0 OR origin IS NOT NULL").selectExpr(
        "doc_id",
        "source",
        f"coalesce(weight / {max(1, cycle)}, 0) AS share",
        "epoch",
        "begin - ahead AS start",
        "end - begin AS length",
        f"begin % {block_size} AS offset",
        "block",
        "origin + release AS release",
        "origin + deadline AS deadline",
        "origin + slot AS slot",
    )


def order_by_mixture(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the full rows of documents whose first span is scheduled, in mixture order."""
    first_spans = spans.filter("start = 0 AND slot IS NOT NULL").groupBy(
        "doc_id", "epoch"
    )
    first_spans = first_spans.agg(F.min(F.struct("slot", "offset")).alias("place"))
    first_spans = scratch.pin(first_spans.select("doc_id", "place.*"))
    join_condition = documents["doc_id"].eqNullSafe(first_spans["doc_id"])
    ordered = documents.join(broadcast_if_small(first_spans), join_condition)
    ordered = ordered.orderBy(
        first_spans["slot"], first_spans["offset"], first_spans["doc_id"]
    )
    return ordered.drop(*(first_spans[name] for name in first_spans.columns))


def _count_releases_per_slot(weights: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Count the blocks released at each slot. Weights are Python ints to avoid int64 overflow."""
    cycle = weights.sum()
    start_turns, stop_turns = (-(-slot * weights // cycle) for slot in (start, stop))
    counts = (stop_turns - start_turns).astype(np.int64)
    remainder, weight, source_offset = (
        np.repeat(values.astype(np.int64), counts)
        for values in (
            start_turns * cycle - start * weights,
            weights,
            np.cumsum(counts) - counts,
        )
    )
    steps = (np.arange(counts.sum()) - source_offset).astype(
        np.int64 if cycle < 2**44 else object
    )
    return np.bincount(
        ((remainder + steps * cycle) // weight).astype(np.int64), minlength=stop - start
    )


def _build_schedule_table(spark: SparkSession, mixture: Mixture) -> DataFrame:
    """Build one cycle's schedule as a lookup table, broadcasting it if it fits in a single period."""
    schema = "served string, turn long, release long, deadline long, slot long"
    if mixture.cycle == mixture.period:
        return F.broadcast(create_small_dataframe(spark, list(mixture.turns()), schema))

    def schedule_periods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sources, *numeric_columns = zip(*mixture.turns(Period(**row)))
                columns = [
                    pa.array(sources, pa.string()),
                    *map(pa.array, numeric_columns),
                ]
                yield pa.record_batch(columns, ["served", *ScheduledBlock._fields[1:]])

    periods = list(mixture.periods())
    periods_df = create_small_dataframe(
        spark, periods, "start long, stop long, carried array<long>"
    )
    n_partitions = max(1, min(len(periods), get_shuffle_partitions(periods_df)))
    # Force a sort-merge join: the planner would estimate one row per period and broadcast the result.
    return (
        periods_df.repartition(n_partitions)
        .mapInArrow(schedule_periods, schema)
        .hint("merge")
    )


def _document_size(size: ColumnOrName | None) -> Column:
    size_col = F.length("text") if size is None else to_column(size)
    return F.greatest(size_col.cast("long"), F.lit(0))


def _with_stream_offset(doc_epochs: DataFrame, seed: int) -> DataFrame:
    """Add ``ahead``, the cumulative size of the preceding documents in the source's stream.

    Documents are ordered by a hash, whose leading bits split even the largest source into balanced
    ranges. Running totals are computed within each range, then across ranges using one row each.
    """
    range_bits = (4 * get_shuffle_partitions(doc_epochs)).bit_length()
    hashed = doc_epochs.withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
    hashed = hashed.withColumn(
        "range", F.struct("source", "epoch", F.shiftright("draw", 64 - range_bits))
    )

    def sum_preceding_sizes(window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    range_sizes = hashed.groupBy("range").agg(F.sum("size").alias("size"))
    range_offset = sum_preceding_sizes(
        Window.partitionBy("range.source").orderBy("range")
    )
    offset_in_range = sum_preceding_sizes(
        Window.partitionBy("range").orderBy("draw", "doc_id", "size")
    )
    joined = hashed.join(
        range_sizes.select("range", range_offset.alias("earlier_ranges")), "range"
    )
    return joined.withColumn("ahead", F.col("earlier_ranges") + offset_in_range)
