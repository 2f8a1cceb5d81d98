"""Check that Spark task retries do not change results."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.support import assert_same_rows, capture_dir, run_sql
from ticklane import plans
from ticklane.operators import features
from ticklane.sources.capture import Capture
from ticklane.sources.lake import Lake
from ticklane.streaming import transport
from ticklane.streaming.progress import Progress


def with_first_attempt_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it emits its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def expected_result(name: str):
    return run_sql(capture_dir("sf0.001"), plans.get_sql_statements()[name])


def test_sliced_windows_are_correct_after_task_retries(slicing_spark):
    ticks_df = with_first_attempt_failure(
        Capture(slicing_spark, capture_dir("sf0.001")).ticks()
    )
    assert_same_rows(features.tick_returns(ticks_df), expected_result("tick_returns"))


def test_landed_row_count_is_correct_after_task_retries(spark, tmp_path):
    records_df = with_first_attempt_failure(
        Capture(spark, capture_dir("sf0.001")).topic().read(spark)
    )
    lake = Lake(str(tmp_path / "lake"))
    transport.land_batch(records_df, 0, lake, Progress(str(tmp_path / "progress")))
    assert lake.lines(spark).count() == expected_result("topic_to_lake").num_rows
