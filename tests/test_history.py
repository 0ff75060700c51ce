"""The position history under overlapping loads, repeated runs and runs that stop midway."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from zoneflow.plans import history as module
from zoneflow.plans.history import PositionHistory
from zoneflow.session import new_work_dir
from zoneflow.sinks.tables import POSITION_HISTORY
from zoneflow.sources.messages import distinct_readings, read_messages


@pytest.fixture
def messages(spark, odd):
    return read_messages(spark, f"{odd}/position_messages.parquet").where("message_time < '2026-03-04'")


@pytest.fixture
def history(spark):
    return PositionHistory(spark, new_work_dir(spark, "test_history"))


def _rows(readings):
    return sorted(readings.select(*POSITION_HISTORY.columns).collect(), key=str)


def test_overlapping_loads_equal_one_load(messages, history):
    middle = F.lit(dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc))
    history.merge(messages.where(F.col("message_time") < middle), "1")
    history.merge(messages, "2")
    history.merge(messages, "3")
    assert _rows(history.readings()) == _rows(distinct_readings(messages))
    assert history.changes().where("run_day = '3'").isEmpty()


def test_a_repeated_run_changes_nothing(messages, history):
    history.merge(messages.where("topic_partition = 0"), "1")
    before = _rows(history.readings())
    history.merge(messages, "1")
    assert history.runs() == ["1"] and _rows(history.readings()) == before


def test_a_stopped_run_is_unseen_and_can_be_repeated(messages, history, monkeypatch):
    history.merge(messages.where("topic_partition = 0"), "1")
    before = _rows(history.readings())

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(module, "create_marker", stop)
        with pytest.raises(RuntimeError):
            history.merge(messages, "2")
    assert history.runs() == ["1"] and _rows(history.readings()) == before
    history.merge(messages, "2")
    assert _rows(history.readings()) == _rows(distinct_readings(messages))


def test_a_load_without_messages(messages, history):
    history.merge(messages.limit(0), "1")
    history.merge(messages, "2")
    assert _rows(history.readings()) == _rows(distinct_readings(messages))
