"""Daily runs with carried state give exactly the rows of one run over everything."""

from __future__ import annotations

import pytest

from tests.test_streams import _combined
from zoneflow.operators import geofence
from zoneflow.plans import incremental
from zoneflow.plans import queries as q


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_runs_equal_whole_run(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    whole = _combined(q.geofence_job(spark, d))
    daily = _combined(q.daily_incremental_geofence(spark, d))
    assert daily == whole


def test_a_daily_run_finds_its_dwell_reports_once(spark, sf001, tmp_path, monkeypatch):
    """The outputs and the state for the next day read the same stored reports."""
    calls, find = [], geofence._dwell_chunked
    monkeypatch.setattr(geofence, "_dwell_chunked", lambda *args: calls.append(1) or find(*args))
    staged = str(tmp_path / "pings")
    date = incremental.stage_pings_by_day(q._messages(spark, sf001), staged)[0]
    incremental.run_day(spark, staged, date, q._catalogue(spark, sf001), None, str(tmp_path / "out"))
    assert len(calls) == 1
