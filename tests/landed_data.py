"""Landed files built for the tests (made up, with deliberately broken cells)."""

import datetime as dt

R1 = dt.datetime(2024, 5, 1, 8, 0)
R2 = dt.datetime(2024, 5, 1, 9, 0)

SENSOR_MAP = [("Temp1", "temp1", "temp", 1), ("Temp2", "temp2", "temp", 2), ("PH1", "ph1", "ph", 1), ("PH2", "ph2", "ph", 2)]


def _file(name, lines, received):
    return [(name, i + 1, line, received) for i, line in enumerate(lines)]


def landed_rows():
    rows = []
    rows += _file(
        "U1_20240501_Temp1.tsv",
        ["value\tstatus\ttimestamp\r", "30.5\tok\t2024-05-01 07:00:00\r", "31\tok\t2024-05-01 07:01:00.5", "", "NA\t\t2024-05-01 07:02:00"],
        R1,
    )
    rows += _file("U1_20240501_Temp2.tsv", ["timestamp\tvalue", "2024-05-01 07:00:10\t30.9", "2024-05-01 07:01:10\t31.2"], R1)
    rows += _file("U1_20240501_Temp3.tsv", ["timestamp\tvalue", "2024-05-01 07:00:10\t1"], R1)
    rows += _file("U1_20240501_PH1.tsv", ["time\tvalue", "2024-05-01 07:00:10\t7"], R1)
    rows += _file(
        "U1_20240501_PH2.tsv",
        ["timestamp\tvalue", "2024-05-01 07:00:10\t7,1", "2024-02-30 07:00:10\t7.1", "2024-05-01 07:03:10\tERR", "2024-05-01 07:04:10\t7.2"],
        R1,
    )
    rows += _file(
        "U1_20240501_batch_info.csv",
        ["StartDate\tEndDate\tBatchID", "2024-05-01 06:00:00\t2024-05-01 18:00:00\tKA00010001", "2024-05-01 18:00:00\t\tNA", "bad\t\tKA000100012"],
        R1,
    )
    rows += _file("U1_20240501_batch_phase.csv", ["StartDate\tEndDate\tBatchPhase", "2024-05-01 06:00:00\t2024-05-01 07:00:00\tpreperation"], R1)
    rows += _file("U1_20240502_Temp1.tsv", ["timestamp\tvalue", "2024-05-01 07:00:00\t99", "2024-05-01 07:05:00\t32"], R2)
    return rows


def stored_readings():
    t = dt.datetime(2024, 5, 1, 7, 4, 10)
    return [("U1", "ph2", t, 7.0, "U1_20240430_PH2.tsv", dt.datetime(2024, 4, 30, 12))]
