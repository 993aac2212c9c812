import pytest

from roomtide.operators.lookups import measured, measured_join
from roomtide.session import temporary_settings


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test twice: with default settings, then with broadcast joins disabled."""
    settings = {}
    if request.param == "shuffled":
        settings["spark.sql.autoBroadcastJoinThreshold"] = "-1"
        for lookup_fn in (measured, measured_join):
            monkeypatch.setattr(lookup_fn, "__defaults__", (0,))
    with temporary_settings(spark, settings):
        yield
