"""Hand-computed answers on a small built process day."""

import datetime as dt

from cultiva.operators.intervals import batch_phase_matches
from cultiva.plans import differences
from tests.edge_data import frames, t


def _secs(td: dt.timedelta) -> int:
    return int(td.total_seconds())


def test_phase_start_on_shared_boundary_matches_both_batches(spark):
    r, b, p = frames(spark)
    m = batch_phase_matches(b, p)
    assert m.count() == 9
    starts_1020 = sorted(x["batch_row_id"] for x in m.where("phase_row_id = 4").collect())
    assert starts_1020 == [2, 3]


def test_sensor_difference_rounds_half_up_and_keeps_outside_partner(spark):
    r, b, p = frames(spark)
    rows = differences.sensor_difference(r, b, p, batch_id="LOT_A", sensor_type="temp").collect()
    got = sorted((x["date"], x["temp_difference"]) for x in rows)
    assert got == [(t("10:02"), 9.0), (t("10:05"), 16.0), (t("10:05"), 17.0), (t("10:10"), 23.0)]
    dates = [x["date"] for x in rows]
    assert dates == sorted(dates)
    ph = sorted(
        (x["date"], x["ph_difference"])
        for x in differences.sensor_difference(r, b, p, batch_id="LOT_A", sensor_type="ph").collect()
    )
    assert ph == [(t("10:02"), 0.5), (t("10:05"), 1.0)]


def test_all_batch_differences_multiply_and_skip_incomplete_minutes(spark):
    r, b, p = frames(spark)
    got = sorted(
        (x["batch_id"], x["date"], x["temp_difference"], x["ph_difference"])
        for x in differences.all_batch_differences(r, b, p).collect()
    )
    assert got == [
        ("LOT_A", t("10:02"), 9.0, 0.5),
        ("LOT_A", t("10:05"), 16.0, 1.0),
        ("LOT_A", t("10:05"), 17.0, 1.0),
        ("LOT_C", t("10:43"), 0.0, 0.0),
        ("LOT_C", t("10:51"), 0.0, 0.0),
    ]


def test_test_batches_are_accepted_by_id_and_unknown_ids_give_nothing(spark):
    r, b, p = frames(spark)
    assert differences.sensor_difference(r, b, p, batch_id="TEST_1").count() == 1
    assert differences.sensor_difference(r, b, p, batch_id="NO_SUCH").count() == 0
