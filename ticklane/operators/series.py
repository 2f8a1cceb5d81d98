"""Skew-tolerant window functions over ordered series that may be too large for one task.

``Window.partitionBy("symbol")`` sends a symbol's whole history to one task, and one symbol can be
a third of the market. ``Series`` range-partitions long series into roughly equal slices instead:

1. Sample the input, in the only pass before the main one. If no series is oversized, use a plain
   window and skip the remaining steps.
2. Split oversized series at every n-th sampled row. Boundaries follow the data distribution, so
   bursts, null timestamps and duplicate timestamps are all split.
3. Replicate rows near each boundary to the adjacent slice. The sample is a subset of the input, so
   an overlap back to the ninth sampled row before a boundary holds at least nine context rows.

The sample only determines the boundaries. Every row is processed, and results match a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklane.session import cached, create_small_dataframe
from ticklane.sources import scratch

SLICE_ROWS_SETTING = "spark.ticklane.sliceRows"
# Without this setting, a series is split if it exceeds the row count per core, clamped to these
# bounds: splitting a shorter series is not worth the overhead, and a longer one would spill.
_SLICE_THRESHOLD_BOUNDS = (50_000, 2_000_000)
_SLICES_PER_SHARE = 4
# Beyond this limit slices grow in size, not number. This bounds all collected and broadcast data.
MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 256
# Assumed bytes per row, used to derive the sampling fraction from the optimizer's size estimate.
_ROW_BYTES = 16

SLICE_COLUMN = "_slice"
_OWNER_SLICE_COLUMN = "_home"
_COPY_COLUMN = "_copy"
_IN_OWNER_SLICE = f"{SLICE_COLUMN} = {_OWNER_SLICE_COLUMN}"

ReduceFn = Callable[[Column], Column]
CarrySpecs = dict[str, tuple[Column, ReduceFn]]


@dataclass(frozen=True)
class _SliceBoundaries:
    by_series: DataFrame
    most_per_series: int
    unbalanced: DataFrame | None


class Series:
    """Rows partitioned by ``keys`` and sorted by ``order_by``, ascending with nulls first.

    Window functions may access up to ``before`` preceding and ``after`` following rows. ``df`` is
    evaluated more than once, so it must be deterministic.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        before: int = 0,
        after: int = 0,
    ):
        self.keys, self.order = list(keys), list(order_by)
        self._before, self._after = before, after
        boundaries = self._draw_cuts(df)
        if boundaries and boundaries.unbalanced is not None:
            # Identical sort keys cannot be split by range, so materialize a unique ID as tiebreaker.
            skewed = _join_lookup_table(df, boundaries.unbalanced, self.keys, "semi")
            non_skewed = _join_lookup_table(
                df, boundaries.unbalanced, self.keys, "anti"
            )
            with_ids = scratch.pin(
                skewed.withColumn(_COPY_COLUMN, F.monotonically_increasing_id())
            )
            df = with_ids.unionByName(non_skewed, allowMissingColumns=True)
            self.order.append(_COPY_COLUMN)
            boundaries = self._draw_cuts(df)
        self.is_split = boundaries is not None
        if self.is_split:
            slice_ids_expr = f"explode(sequence(0, size(_cuts))) AS {SLICE_COLUMN}"
            self._slices = boundaries.by_series.selectExpr(*self.keys, slice_ids_expr)
            self._split_rows = self._locate(df, boundaries, "inner").drop(
                "_cuts", "_place"
            )
            self._rows = self._with_context(self._locate(df, boundaries, "left"))
        else:
            self._rows = df.selectExpr(
                "*", f"0 AS {SLICE_COLUMN}", f"0 AS {_OWNER_SLICE_COLUMN}"
            )
        self.slice_keys = [*self.keys, SLICE_COLUMN] if self.is_split else self.keys
        self.window = Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    def annotate(
        self, columns: dict[str, Column], position: str | None = None
    ) -> DataFrame:
        """Return each input row once, with ``columns`` evaluated over ``window``.

        ``position`` names an optional column for the 1-based row number within the whole series.
        """
        if position:
            columns = columns | {position: self.so_far(F.lit(1), F.count)}
        df = (
            self._rows.withColumns(columns)
            .filter(_IN_OWNER_SLICE)
            .drop(_OWNER_SLICE_COLUMN)
        )
        if position and self.is_split:
            df = self.with_earlier(df, "_n_earlier", F.lit(1), F.sum)
            df = df.withColumn(
                position, F.expr(f"{position} + coalesce(_n_earlier, 0)")
            )
        return df.drop("_n_earlier")

    def so_far(self, value: Column, agg_fn: ReduceFn) -> Column:
        """Build a running aggregate of ``value`` within each slice, for use with ``annotate``."""
        frame = self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return agg_fn(F.when(F.expr(_IN_OWNER_SLICE), value)).over(frame)

    def with_earlier(
        self, annotated: DataFrame, name: str, value: Column, agg_fn: ReduceFn
    ) -> DataFrame:
        """Add the sum, minimum or maximum of ``value`` over all earlier slices of the series.

        Combine with ``so_far`` to compute a running aggregate over a series of any length.
        """
        return self.with_carries(annotated, earlier={name: (value, agg_fn)}, later={})

    def with_carries(
        self, annotated: DataFrame, earlier: CarrySpecs, later: CarrySpecs
    ) -> DataFrame:
        """Add multiple aggregates over earlier and later slices in one pass; see ``with_earlier``."""
        specs = earlier | later
        aggs = [agg_fn(F.col(name)).alias(name) for name, (_, agg_fn) in specs.items()]
        values = [value.alias(name) for name, (value, _) in specs.items()]
        if not self.is_split:
            fields = self._rows.select(*values).agg(*aggs).schema
            return annotated.withColumns(
                {x.name: F.lit(None).cast(x.dataType) for x in fields}
            )
        carry_window = Window.partitionBy(*self.keys).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_cols = {
            name: agg_fn(F.col(name)).over(
                carry_window.orderBy(direction(SLICE_COLUMN))
            )
            for carry_specs, direction in ((earlier, F.asc), (later, F.desc))
            for name, (_, agg_fn) in carry_specs.items()
        }
        values_df = self.split_rows().select(*self.slice_keys, *values)
        values_df = values_df.filter(
            " OR ".join(f"{name} IS NOT NULL" for name in specs)
        )
        # Slices with no values still need a row so that carried aggregates propagate to them.
        padded = values_df.unionByName(self._slices, allowMissingColumns=True)
        per_slice = padded.groupBy(*self.slice_keys).agg(*aggs).withColumns(carry_cols)
        return self.with_slice_values(annotated, per_slice)

    def split_rows(self) -> DataFrame:
        """Return the rows of series that were split into multiple slices."""
        return self._split_rows.withColumnRenamed(_OWNER_SLICE_COLUMN, SLICE_COLUMN)

    def with_slice_values(
        self, annotated: DataFrame, per_slice: DataFrame
    ) -> DataFrame:
        """Left join a table that has at most one row for each slice of ``split_rows``."""
        return _join_lookup_table(annotated, per_slice, self.slice_keys, "left")

    def _draw_cuts(self, df: DataFrame) -> _SliceBoundaries | None:
        """Sample ``df`` to choose slice boundaries, or return None if no series is oversized.

        A series outside the ``MAX_SLICES`` longest is at most their mean length, so fits one slice.
        """
        spark = df.sparkSession
        frame_rows = self._before + self._after + 1
        n_bytes = int(
            str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        )
        _, estimated_slice_rows = _compute_slice_limits(spark, n_bytes // _ROW_BYTES)
        fraction = min(1.0, max(_SAMPLES_PER_SLICE, frame_rows) / estimated_slice_rows)

        with cached(
            df.select(*self.keys, *self.order).sample(fraction, seed=0)
        ) as sample:
            sizes = sample.groupBy(*self.keys).count()
            longest = sizes.orderBy(F.desc("count")).take(MAX_SLICES)
            n_rows = round(sum(row["count"] for row in longest) / fraction)
            threshold, slice_rows = _compute_slice_limits(spark, n_rows)
            oversized = [row for row in longest if row["count"] > threshold * fraction]
            if not oversized:
                return None
            samples_per_slice = max(
                slice_rows * fraction, sum(x["count"] for x in oversized) // MAX_SLICES
            )
            stride = max(min(_SAMPLES_PER_SLICE, round(samples_per_slice)), frame_rows)
            subsample = sample.sample(min(1.0, stride / samples_per_slice), seed=1)
            oversized_keys = create_small_dataframe(
                spark, oversized, sizes.schema
            ).drop("count")
            return self._cut(
                _join_lookup_table(subsample, oversized_keys, self.keys, "semi"), stride
            )

    def _cut(self, sample: DataFrame, stride: int) -> _SliceBoundaries:
        window = Window.partitionBy(*self.keys).orderBy("start")
        # Adjacent slices overlap between ``context_from`` and ``context_to``.
        boundary = F.struct(
            "start",
            F.lag("start", self._before).over(window).alias("context_from"),
            F.lead("start", self._after).over(window).alias("context_to"),
        )
        slices = (
            sample.repartition(*self.keys)
            .groupBy(*self.keys, F.struct(*self.order).alias("start"))
            .count()
            .withColumns(
                {
                    "cut": boundary,
                    SLICE_COLUMN: F.floor((F.row_number().over(window) - 1) / stride),
                }
            )
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(F.min("cut").alias("cut"), F.sum("count").alias("weight"))
        )
        boundaries = F.sort_array(
            F.collect_list(F.when(F.col(SLICE_COLUMN) > 0, F.col("cut")))
        )
        by_series = slices.groupBy(*self.keys).agg(
            boundaries.alias("_cuts"),
            F.max(SLICE_COLUMN).alias("n_cuts"),
            F.max("weight").alias("weight"),
        )
        # Collect the boundaries to the driver so that later passes and retries use the same values.
        collected = by_series.toArrow()
        max_boundaries, max_weight = (
            max(collected[name].to_pylist(), default=0) for name in ("n_cuts", "weight")
        )
        materialized = sample.sparkSession.createDataFrame(collected, by_series.schema)
        skewed_keys = materialized.filter(F.col("weight") > 3 * stride).select(
            *self.keys
        )
        unbalanced = skewed_keys if max_weight > 3 * stride else None
        return _SliceBoundaries(
            materialized.drop("n_cuts", "weight"), max_boundaries, unbalanced
        )

    def _locate(
        self, df: DataFrame, boundaries: _SliceBoundaries, how: str
    ) -> DataFrame:
        """Assign each row's owner slice (the count of boundaries at or before it) by binary search."""
        assigned = _join_lookup_table(
            df, boundaries.by_series, self.keys, how
        ).withColumns({"_place": F.struct(*self.order), _OWNER_SLICE_COLUMN: F.lit(0)})
        for step in (
            2**bit for bit in reversed(range(boundaries.most_per_series.bit_length()))
        ):
            boundary_reached = (
                f"get(_cuts, {_OWNER_SLICE_COLUMN} + {step - 1}).start <= _place"
            )
            assigned = assigned.withColumn(
                _OWNER_SLICE_COLUMN,
                F.expr(f"{_OWNER_SLICE_COLUMN} + if({boundary_reached}, {step}, 0)"),
            )
        return assigned

    def _with_context(self, assigned: DataFrame) -> DataFrame:
        """Emit each row for its owner slice and for any adjacent slice that needs it as context."""
        context_to = f"get(_cuts, {_OWNER_SLICE_COLUMN} - 1).context_to"
        overlaps_prev = f"{_OWNER_SLICE_COLUMN} > 0 AND ({context_to} IS NULL OR _place < {context_to})"
        overlaps_next = f"get(_cuts, {_OWNER_SLICE_COLUMN}).context_from <= _place"
        slice_ids_expr = f"sequence({_OWNER_SLICE_COLUMN} - if({overlaps_prev}, 1, 0), {_OWNER_SLICE_COLUMN} + if({overlaps_next}, 1, 0))"
        with_slice_ids = assigned.withColumn(SLICE_COLUMN, F.expr(slice_ids_expr)).drop(
            "_cuts", "_place"
        )
        return with_slice_ids.withColumn(SLICE_COLUMN, F.explode_outer(SLICE_COLUMN))


def _compute_slice_limits(spark: SparkSession, n_rows: int) -> tuple[int, int]:
    """Return the split threshold and target slice size, in rows, for an input of ``n_rows``."""
    if configured_rows := int(spark.conf.get(SLICE_ROWS_SETTING, "0")):
        return configured_rows, configured_rows
    rows_per_core = n_rows // spark.sparkContext.defaultParallelism
    threshold = min(
        max(rows_per_core, _SLICE_THRESHOLD_BOUNDS[0]), _SLICE_THRESHOLD_BOUNDS[1]
    )
    return threshold, threshold // _SLICES_PER_SHARE


def _join_lookup_table(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Broadcast join a lookup table bounded by ``MAX_SLICES``, using null-safe key equality."""
    key_aliases = {key: f"_their_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{left} <=> {right}" for left, right in key_aliases.items())
    )
    joined = df.join(
        F.broadcast(lookup.withColumnsRenamed(key_aliases)), condition, how
    )
    return joined.drop(*key_aliases.values())
