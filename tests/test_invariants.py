"""Results that must not change with the session or with how the work is split."""

from cultiva.functions.labels import is_production
from cultiva.plans import differences
from cultiva.sources.tables import read_batches, read_phases, read_readings
from tests.compare import rows_of_spark


def _tables(spark, data_root, sf="sf0.01"):
    f = str(data_root / sf)
    return read_readings(spark, f), read_batches(spark, f), read_phases(spark, f)


def test_all_batch_report_is_the_union_of_per_batch_merges(spark, data_root):
    r, b, p = _tables(spark, data_root, "sf0.001")
    whole = sorted(rows_of_spark(differences.all_batch_differences(r, b, p)))
    ids = sorted({x["batch_id"] for x in b.where(is_production("batch_id")).select("batch_id").collect()})
    parts = []
    for bid in ids:
        for x in differences.merged_sensor_difference(r, b, p, batch_id=bid).collect():
            parts.append(x)
    units = {x["batch_id"]: x["unit"] for x in b.where(is_production("batch_id")).collect()}
    union = sorted(rows_of_spark(
        spark.createDataFrame(
            [(units[x["batch_id"]], x["batch_id"], x["date"], x["temp_difference"], x["ph_difference"]) for x in parts],
            "unit string, batch_id string, date timestamp_ntz, temp_difference double, ph_difference double",
        )
    )) if parts else []
    assert whole == union
