"""Trend signals with unbounded lookback: crossovers and exponential moving averages (EMAs)."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklane.operators import features, ticks
from ticklane.operators.series import SLICE_COLUMN, Series

# Moving averages are treated as equal within this tolerance, relative to the long average.
CROSSOVER_TOLERANCE = 1e-9
# Smoothing factor (alpha) of the EMA corresponding to each simple moving average.
EMA_WEIGHTS = {f"ema_{n}": 2 / (n + 1) for n in features.SMA_ROWS.values()}


def _build_price_series(flat_ticks: DataFrame, before: int = 0) -> Series:
    prices = ticks.filter_has_event_time(flat_ticks).select("symbol", "ts", "close_24h")
    return Series(prices, ["symbol"], ["ts", "close_24h"], before)


def find_crossovers(flat_ticks: DataFrame) -> DataFrame:
    """Find ticks where the short moving average crosses above or below the long one."""
    series = _build_price_series(flat_ticks, features.LOOK_BACK)
    slice_window = Window.partitionBy(*series.slice_keys).orderBy("seq")
    signals = (
        series.annotate(features.moving_averages(series.window), position="seq")
        .where(f"abs(sma_3 - sma_10) > {CROSSOVER_TOLERANCE} * abs(sma_10)")
        .withColumn("direction", F.expr("if(sma_3 > sma_10, 'up', 'down')"))
        .withColumn("previous", F.lag("direction").over(slice_window))
    )
    if series.is_split:
        # Compare each slice's first direction with the last one from earlier slices. Boundary rows
        # share one small window partition per symbol; interior crossovers stay partitioned by slice.
        is_boundary = (
            F.isnull("previous") | F.lead("direction").over(slice_window).isNull()
        )
        boundary_window = Window.partitionBy(
            "symbol", F.expr(f"if(at_edge, NULL, {SLICE_COLUMN})")
        ).orderBy("seq")
        signals = (
            signals.withColumn("at_edge", is_boundary)
            .where("at_edge OR direction != previous")
            .withColumn(
                "previous",
                F.coalesce("previous", F.lag("direction").over(boundary_window)),
            )
        )
    return signals.where("direction != previous").select(
        "symbol", "seq", "ts", "close_24h", *features.SMA_ROWS, "direction"
    )


def compute_emas(flat_ticks: DataFrame) -> DataFrame:
    """Compute both EMAs for every tick over its symbol's full history.

    Window functions cannot reference their own previous result, so sorted slices are streamed
    through ``mapInArrow``. The recurrence is linear, so each slice's initial state is precomputed.
    """
    series = _build_price_series(flat_ticks)
    df = series.annotate({}).select("symbol", SLICE_COLUMN, "ts", "close_24h")
    if series.is_split:
        df = series.with_slice_values(df, _compute_slice_initial_states(series))
    else:
        null_emas = {name: F.lit(None).cast("double") for name in EMA_WEIGHTS}
        df = df.withColumns({"seq": F.lit(0).cast("bigint"), **null_emas})
    ordered = df.repartition(*series.slice_keys).sortWithinPartitions(
        *series.slice_keys, "ts", "close_24h"
    )
    smoothed = ordered.mapInArrow(_apply_ema_to_batches, ordered.schema.toNullable())
    return smoothed.select("symbol", "seq", "ts", "close_24h", *EMA_WEIGHTS)


def _compute_slice_initial_states(series: Series) -> DataFrame:
    """Compute ``seq`` and both EMAs as of the row preceding each slice."""
    desc_window = Window.partitionBy(*series.slice_keys).orderBy(
        F.desc("ts"), F.desc("close_24h")
    )
    partial_emas = [
        F.sum(alpha * F.pow(1 - alpha, "age") * F.col("close_24h")).alias(name)
        for name, alpha in EMA_WEIGHTS.items()
    ]
    summaries = (
        series.split_rows()
        .withColumn("age", F.row_number().over(desc_window) - 1)
        .groupBy(*series.slice_keys)
        .agg(
            F.count("*").alias("n"),
            F.max_by("close_24h", "age").alias("opening"),
            *partial_emas,
        )
    )
    ema_fields = ", ".join(f"{name} DOUBLE" for name in EMA_WEIGHTS)
    schema = f"symbol STRING, {SLICE_COLUMN} INT, seq BIGINT, {ema_fields}"
    return summaries.groupBy("symbol").applyInPandas(_fold_slice_summaries, schema)


def _fold_slice_summaries(slices: pd.DataFrame) -> pd.DataFrame:
    """Fold one symbol's slice summaries (at most ``MAX_SLICES``) into per-slice initial states."""
    slices = slices.sort_values(SLICE_COLUMN)
    initial_states = slices[["symbol", SLICE_COLUMN]].assign(
        seq=slices["n"].cumsum() - slices["n"]
    )
    for name, alpha in EMA_WEIGHTS.items():
        values = [slices["opening"].iloc[0]]
        for n, partial_ema in zip(slices["n"], slices[name]):
            values.append(partial_ema + (1 - alpha) ** n * values[-1])
        initial_states[name] = values[:-1]
    return initial_states[initial_states["seq"] > 0]


def _apply_ema_to_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each row's ``seq`` and EMAs from its slice's initial state. Slices may span batches."""
    current_key, state = None, {}
    for batch in batches:
        closes = batch["close_24h"].to_numpy()
        symbol_ids = batch["symbol"].dictionary_encode().indices.to_numpy()
        key_changes = np.diff(symbol_ids, prepend=-1) | np.diff(
            batch[SLICE_COLUMN].to_numpy(), prepend=-1
        )
        starts = np.flatnonzero(key_changes)
        results = {"seq": np.empty(len(batch), np.int64)}
        results |= {name: np.empty(len(batch)) for name in EMA_WEIGHTS}
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            key = batch["symbol"][start].as_py(), batch[SLICE_COLUMN][start].as_py()
            if key != current_key:
                current_key = key
                state = {name: batch[name][start].as_py() for name in results}
            results["seq"][start:end] = (state["seq"] or 0) + np.arange(
                1, end - start + 1
            )
            for name, alpha in EMA_WEIGHTS.items():
                seed = closes[start] if state[name] is None else state[name]
                seeded_closes = pd.Series(np.append(seed, closes[start:end]))
                results[name][start:end] = (
                    seeded_closes.ewm(alpha=alpha, adjust=False).mean().values[1:]
                )
            state = {name: values[end - 1] for name, values in results.items()}
        yield pa.record_batch(
            {name: results.get(name, batch[name]) for name in batch.schema.names}
        )
