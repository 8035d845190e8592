"""Plans of steps that have to stay cheap on large tables."""

import datetime as dt

import pytest
from cultiva.plans.similar_stretches import similar_stretch_search
from cultiva.sources.tables import BATCH_INFO_SCHEMA, BATCH_PHASE_SCHEMA, READINGS_SCHEMA

T = dt.datetime(2024, 6, 1, 10, 0)


@pytest.fixture(scope="module")
def tables(spark):
    """Three hours of made-up readings of one batch."""
    loaded = T + dt.timedelta(days=1)
    rows = [("U1", s, T + dt.timedelta(minutes=m), 30.0 + m % 7, "f", loaded) for m in range(180) for s in ("temp1", "temp2")]
    end = T + dt.timedelta(hours=3)
    return (
        spark.createDataFrame(rows, READINGS_SCHEMA),
        spark.createDataFrame([(1, "U1", T, end, "KA00010001")], BATCH_INFO_SCHEMA),
        spark.createDataFrame([(1, "U1", T, end, "cultivation")], BATCH_PHASE_SCHEMA),
    )


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_runs_of_minutes_are_not_collected_into_arrays(tables, capsys):
    found = similar_stretch_search(*tables[:2], unit="U1", first_minute=T, length=7)
    assert "collect_list" not in _plan(found, capsys)
    assert [tuple(r) for r in found.collect()] == [("U1", "KA00010001", T + dt.timedelta(minutes=7), 0.0)]
