from tests.support import assert_same_rows, make_df, tick
from ticklane import schemas
from ticklane.streaming.distinct_ticks import parse_valid_ticks
from ticklane.streaming.scoring import LiveScorer


def test_predictions_are_settled_by_next_tick(spark, tmp_path):
    batches = [
        [tick("A", 0, 10), tick("A", 1, 11), tick("A", 2, 12), tick("B", 2, 5)],
        [tick("A", 3, 9), tick("A", 1.5, 99)],
        [tick("A", 4, 9)],
    ]
    scorer = LiveScorer(str(tmp_path))
    for batch_id in (0, 1, 1, 2, 2):
        scorer.score_batch(
            make_df(spark, batches[batch_id], schemas.CORE_TICK_SCHEMA), batch_id
        )
    assert_same_rows(
        scorer.predictions(spark).selectExpr(
            "int(close_24h)",
            "scored_in",
            "n_train",
            "status",
            "outcome",
            "p_up IS NOT NULL",
        ),
        [
            (10, 0, 0, "settled", "SUBE", True),
            (11, 0, 0, "settled", "SUBE", True),
            (12, 0, 0, "settled", "BAJA", True),
            (5, 0, 0, "pending", None, True),
            (99, 1, 1, "pending", None, True),
            (9, 1, 1, "settled", None, True),
            (9, 2, 2, "pending", None, True),
        ],
    )
    assert scorer.model(spark, 2).n_examples == 2


def test_future_dated_tick_does_not_block_scoring_of_other_ticks(spark, tmp_path):
    normal_ticks = [tick("A", second, 100 + second % 2) for second in range(45)]
    batches = [
        [*normal_ticks[:15], tick("A", 86_400, 7)],
        normal_ticks[15:30],
        normal_ticks[29:],
    ]
    scorer = LiveScorer(str(tmp_path))
    for batch_id, batch in enumerate(batches):
        scorer.score_batch(make_df(spark, batch, schemas.CORE_TICK_SCHEMA), batch_id)
    rows = scorer.predictions(spark).orderBy("ts", "scored_in").collect()
    assert [row.status for row in rows] == ["settled"] * 45 + ["pending", "late"]
    assert all(
        row.p_up is not None and row.warm_up == (row.scored_in == 0) for row in rows
    )
    # Evaluation skips only warm-up rows, the tick followed by its duplicate and two unsettled rows.
    assert [n for n, row in enumerate(rows) if row.correct is None] == [
        *range(15),
        29,
        45,
        46,
    ]
    assert scorer.model(spark, 2).n_examples == 43
