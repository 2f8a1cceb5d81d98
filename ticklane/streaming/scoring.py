"""Streaming scoring with online learning.

Each batch is scored by the model trained on earlier batches. A prediction is settled when the next
tick for its symbol arrives, and settled predictions are then used to refit the model. Every score
is computed before its label is known, so the prediction history is an out-of-sample evaluation.

Every tick is scored, regardless of its timestamp. Adjacent ticks are found by event time among all
ticks received for the symbol. Ticks are partitioned by hour, and an index of counts per symbol and
hour prunes reads to the partitions that contain ticks adjacent to the batch.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ticklane.functions import times
from ticklane.models import direction
from ticklane.models.direction import DirectionModel
from ticklane.operators import features
from ticklane.operators.features import LOOK_BACK, TICK_COLUMNS, TICK_ORDER
from ticklane.operators.series import Series
from ticklane.sources import scratch, tables
from ticklane.streaming.distinct_ticks import parse_valid_ticks
from ticklane.streaming.progress import Progress

# An unsettled prediction is late once ten more ticks have arrived. It is still settled if its next
# tick arrives after that. A next tick that arrived before the prediction never settles it, because
# the model may have been trained on that tick.
PENDING = "pending"
SETTLED = "settled"
LATE = "late"

PREDICTION_SCHEMA = (
    "symbol STRING, ts TIMESTAMP, close_24h DOUBLE, scored_in BIGINT, n_train BIGINT, p_up DOUBLE, "
    "predicted STRING, warm_up BOOLEAN, status STRING, outcome STRING, correct BOOLEAN"
)

# (symbol, scored_in, place) uniquely identifies a tick, so the last two are stable tie-breakers.
_SORT_COLUMNS = (*TICK_ORDER, "scored_in", "place")
_STORED_TICK_SCHEMA = (
    "ts TIMESTAMP, symbol STRING, close_24h DOUBLE, base_volume_24h DOUBLE, "
    "quote_volume_24h DOUBLE, place BIGINT, n_train BIGINT, p_up DOUBLE, "
    "hour BIGINT, scored_in BIGINT"
)
_OUTCOME_SCHEMA = (
    "symbol STRING, scored_in BIGINT, place BIGINT, target STRING, batch BIGINT"
)
# Hour partition for ticks with a null event time. It sorts first, as nulls do.
_NULL_TIME_SENTINEL = -(2**62)


@dataclass(frozen=True)
class LiveScorer:
    """Scores ticks and stores them, their outcomes and the models in ``folder``.

    A batch reads only state from earlier batches and overwrites only its own output, so it is safe
    to replay after a restart.
    """

    folder: str

    def follow(self, records_df: DataFrame, progress: Progress) -> StreamingQuery:
        progress.claim(records_df.sparkSession, self._ticks_path)
        return progress.each_batch(parse_valid_ticks(records_df), self.score_batch)

    def score_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score a batch of ticks, record newly known outcomes, and refit. Batch IDs start at 0."""
        spark = batch_df.sparkSession
        model = self.model(spark, batch_id - 1)
        new_df = batch_df.selectExpr(
            *TICK_COLUMNS,
            f"{batch_id}L AS scored_in",
            f"{model.n_examples}L AS n_train",
        ).withColumn(
            "hour", F.coalesce(times.hour_label("ts"), F.lit(_NULL_TIME_SENTINEL))
        )
        with scratch.workspace(spark) as materialize:
            new_df = materialize(new_df)
            history_df = self._neighbours(self._count(new_df, batch_id), batch_id)
            combined_df = materialize(
                history_df.unionByName(new_df, allowMissingColumns=True)
            )
            is_new = F.col("scored_in") == batch_id
            scored_df = materialize(
                _predict(combined_df, model).filter(is_new | ~F.col("was_settled"))
            )
            new_scored_df = scored_df.filter(is_new).select(
                *StructType.fromDDL(_STORED_TICK_SCHEMA).names
            )
            writer = tables.cluster_by(new_scored_df, "hour").write.partitionBy(
                "hour", "scored_in"
            )
            writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self._ticks_path)
            settled_df = scored_df.filter("is_settled")
            outcomes_df = settled_df.select("symbol", "scored_in", "place", "target")
            tables.replace(outcomes_df, f"{self._outcomes_path}/batch={batch_id}")
            training_df = features.filter_complete_rows(settled_df).filter(
                "target IS NOT NULL"
            )
            model.refit(training_df).save(spark, self._model_path(batch_id))

    def model(self, spark: SparkSession, batch_id: int) -> DirectionModel:
        """Return the model as of the end of the given batch."""
        if batch_id < 0:
            return DirectionModel.untrained()
        return DirectionModel.load(spark, self._model_path(batch_id))

    def predictions(self, spark: SparkSession) -> DataFrame:
        """Return one ``PREDICTION_SCHEMA`` row per tick. Moves in the dead zone have a null outcome.

        Predictions from an untrained model are flagged as ``warm_up`` and are not evaluated.
        """
        ticks_df = tables.read_or_empty(spark, self._ticks_path, _STORED_TICK_SCHEMA)
        outcomes_df = tables.read_or_empty(spark, self._outcomes_path, _OUTCOME_SCHEMA)
        latest_first = Window.partitionBy("symbol").orderBy(
            F.desc("scored_in"), F.desc("place")
        )
        ranked_df = ticks_df.withColumn("age", F.row_number().over(latest_first))
        join_key = F.struct("symbol", "scored_in", "place").alias("tick")
        joined_df = (
            ticks_df.select("*", join_key)
            .join(outcomes_df.select(join_key, "target", "batch"), "tick", "left")
            .join(
                ranked_df.filter(f"age <= {LOOK_BACK + 1}").select(join_key, "age"),
                "tick",
                "left",
            )
        )
        status = F.when(F.isnotnull("batch"), SETTLED).when(F.isnotnull("age"), PENDING)
        return _format_predictions(
            joined_df.withColumn("status", status.otherwise(LATE))
        )

    @property
    def _ticks_path(self) -> str:
        return f"{self.folder}/ticks"

    @property
    def _outcomes_path(self) -> str:
        return f"{self.folder}/outcomes"

    def _model_path(self, batch_id: int) -> str:
        return f"{self.folder}/models/{batch_id}.json"

    def _count(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        """Store the cumulative tick count and last contributing batch ID per symbol and hour."""
        counts_df = new_df.selectExpr("symbol", "hour", "1L AS n", "scored_in")
        if batch_id:
            path = f"{self.folder}/counts/{(batch_id - 1) % 2}"
            counts_df = counts_df.union(
                tables.read(new_df.sparkSession, path, counts_df.schema)
            )
        totals_df = counts_df.groupBy("symbol", "hour").agg(
            F.sum("n").alias("n"), F.max("scored_in").alias("scored_in")
        )
        return tables.replace(totals_df, f"{self.folder}/counts/{batch_id % 2}")

    def _neighbours(self, counts_df: DataFrame, batch_id: int) -> DataFrame:
        """Read the ticks from earlier batches that surround this batch's ticks in event time.

        ``was_settled`` is accurate for every tick this batch can settle: such a tick's former
        successor now follows a tick from this batch, so it is read as well.
        """
        symbol_hours_df = _find_required_symbol_hours(counts_df, batch_id)
        schema = StructType.fromDDL(_STORED_TICK_SCHEMA)
        hours = tables.get_partition_values(symbol_hours_df, "hour")
        stored_df = tables.read_partitions(
            symbol_hours_df.sparkSession, self._ticks_path, schema, "hour", hours
        )
        join_key = F.struct("symbol", "hour").alias("cell")
        history_df = stored_df.filter(F.col("scored_in") < batch_id).select(
            "*", join_key
        )
        context_df = history_df.join(
            symbol_hours_df.select(join_key), "cell", "left_semi"
        ).drop("cell")
        series = Series(context_df, ["symbol"], _SORT_COLUMNS, after=1)
        annotated_df = series.annotate({"was_settled": _is_settled(series.window)})
        return annotated_df.select(*schema.names, "was_settled")


def _find_required_symbol_hours(counts_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the (symbol, hour) pairs with a new tick, one of its nine predecessors, or its successor."""
    asc_window = Window.partitionBy("symbol").orderBy("hour")
    desc_window = Window.partitionBy("symbol").orderBy(F.desc("hour"))
    has_new_ticks = F.col("scored_in") == batch_id
    first_row = F.expr("last - n + 1")
    last_row = F.col("last")
    in_lookahead = (
        first_row <= F.max(F.when(has_new_ticks, last_row)).over(asc_window) + 1
    )
    in_lookback = (
        last_row
        >= F.min(F.when(has_new_ticks, first_row)).over(desc_window) - LOOK_BACK
    )
    cumulative_df = counts_df.withColumn("last", F.sum("n").over(asc_window))
    return (
        cumulative_df.withColumn("near", in_lookahead | in_lookback)
        .filter("near")
        .select("symbol", "hour")
    )


def _is_settled(window: WindowSpec) -> Column:
    return F.lead("scored_in", 1, -1).over(window) >= F.col("scored_in")


def _predict(df: DataFrame, model: DirectionModel) -> DataFrame:
    """Assign a score and position to unscored rows, and label settled rows from their next tick."""
    series = Series(df, ["symbol"], _SORT_COLUMNS, LOOK_BACK, after=1)
    is_settled = _is_settled(series.window)
    label_columns = {
        "target": F.when(
            is_settled, features.label(features.forward_return(series.window))
        ),
        "is_settled": is_settled,
    }
    features_df = series.annotate(
        features.backward_features(series.window) | label_columns, "position"
    )
    return direction.with_damped_inputs(features_df).withColumns(
        {
            "p_up": F.coalesce("p_up", model.p_up()),
            "place": F.coalesce("place", "position"),
        }
    )


def _format_predictions(df: DataFrame) -> DataFrame:
    return df.withColumn("predicted", direction.predicted_label()).selectExpr(
        "symbol",
        "ts",
        "close_24h",
        "scored_in",
        "n_train",
        "p_up",
        "predicted",
        "n_train = 0 AS warm_up",
        "status",
        "target AS outcome",
        "if(n_train > 0, predicted = target, NULL) AS correct",
    )
