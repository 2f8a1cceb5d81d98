import pytest

from ticklane.llm import corpus
from ticklane.llm.joins import BROADCAST_BYTES_SETTING


def _isolated_session(spark):
    session = corpus.configure(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    return session


@pytest.fixture(scope="session")
def spark(spark):
    """Return a session with a low partition count, suited to small test tables."""
    return _isolated_session(spark)


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with size-based broadcast joins disabled."""
    session = _isolated_session(spark)
    session.conf.set(BROADCAST_BYTES_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
