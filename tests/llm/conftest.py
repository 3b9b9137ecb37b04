import pytest

from tests.support import settings


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable size-based broadcasting so that joins use their large-table code path."""
    monkeypatch.setattr("tierwright.llm.shuffles.MAX_BROADCAST_ROWS", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
