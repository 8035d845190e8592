"""Every query that has a SQL statement of its result, compared with DuckDB over the same tables."""

import pytest

from cultiva import jobs
from cultiva.plans.statements import sql_names, sql_text
from tests.compare import assert_same, duck

NAMES = [n for n in sql_names() if hasattr(jobs, n)]
CORE = ["batch_stats", "all_batch_differences", "readings_in_phase", "ingest_landed_files", "minute_grid_interpolation"]


@pytest.fixture(scope="module")
def small(data_root):
    folder = str(data_root / "sf0.001")
    return folder, duck(folder)


@pytest.fixture(scope="module")
def odd(data_root):
    folder = str(data_root / "odd")
    return folder, duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql_small(spark, small, name):
    folder, con = small
    assert_same(getattr(jobs, name)(spark, folder), con, sql_text(name))


@pytest.mark.parametrize("name", CORE)
def test_query_matches_sql_odd_rows(spark, odd, name):
    folder, con = odd
    assert_same(getattr(jobs, name)(spark, folder), con, sql_text(name))


def test_sensor_difference_is_ordered_by_date(spark, small):
    folder, _ = small
    dates = [r["date"] for r in jobs.sensor_difference(spark, folder, batch_id="B00000").collect()]
    assert dates == sorted(dates)
