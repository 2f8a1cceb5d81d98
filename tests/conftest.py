import pytest

from ticklane import session
from ticklane.operators.series import SLICE_ROWS_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
    }
    # Retry failed tasks, as a cluster would.
    return session.get_session("local[*,2]", settings)


@pytest.fixture
def slicing_spark(spark):
    """Return a session with a slice size so small that a few dozen rows count as a long series."""
    isolated_session = session.configure(spark.newSession())
    isolated_session.conf.set(SLICE_ROWS_SETTING, "25")
    return isolated_session
