"""Station log jobs against DuckDB statements and hand-worked dwell figures."""

from __future__ import annotations

import glob

import pytest

from eventlens.operators import mobility
from eventlens.plans import mobility as jobs
from tests.compare import assert_same_rows, duck

CASES = [
    (jobs.station_log_parse, jobs.STATION_ROWS_SQL),
    (jobs.station_dwell, jobs.STATION_DWELL_SQL),
    (jobs.station_dwell_packed, jobs.STATION_DWELL_PACKED_SQL),
    (jobs.user_top_stations, jobs.USER_TOP_STATIONS_SQL),
    (jobs.dwell_with_coords, jobs.DWELL_WITH_COORDS_SQL),
    (jobs.user_top_stations_with_coords, jobs.USER_TOP_STATIONS_WITH_COORDS_SQL),
    (jobs.station_hourly_presence, jobs.STATION_HOURLY_PRESENCE_SQL),
    (jobs.station_flow_matrix, jobs.STATION_FLOW_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


# Visits invented for the tests.  The packed figure is the difference of the
# time fields read as numbers: 101500 - 093000 = 8500 for the first visit.
VISITS = [
    ("p7", "north", "0930", "1015"), ("p7", "north", "1400", "1520"), ("p7", "pier", "1105", "1240"),
    ("p7", "mill", "1300", "1310"), ("p8", "pier", "0600", "0905"), ("p8", "mill", "1210", "1345"),
    ("p8", "north", "1500", "1501"),
]


def _log(spark, extra=()):
    rows = []
    for user, st, enter, leave in VISITS:
        rows.append(f"{user},20160311{enter}00,{st},1")
        rows.append(f"{user},20160311{leave}00,{st},0")
    rows.extend(extra)
    return spark.createDataFrame(list(enumerate(rows)), "line_id long, line string")


def test_packed_and_real_dwell(spark):
    stations = mobility.parse_station_log(_log(spark), keep_time_text=True)
    packed = {(r.phone, r.station_id): r.dwell_packed
              for r in mobility.dwell_packed(stations).collect()}
    assert packed[("p7", "north")] == 8500 + 12000 and packed[("p7", "pier")] == 13500
    assert packed[("p8", "pier")] == 30500 and packed[("p8", "north")] == 100
    real = {(r.phone, r.station_id): r.dwell_s for r in mobility.dwell(stations).collect()}
    assert real[("p7", "north")] == (45 + 80) * 60 and real[("p8", "mill")] == 95 * 60
    top = {(r.phone, r.rank): r.station_id
           for r in mobility.top_stations(mobility.dwell(stations), 2).collect()}
    assert top == {("p7", 1): "north", ("p7", 2): "pier", ("p8", 1): "pier", ("p8", 2): "mill"}


def test_unpaired_and_unknown_stations(spark):
    extra = ["p7,20160311230000,quay,1",                               # unpaired enter
             "p9,20160311234000,north,1", "p9,20160312000500,north,0",  # across midnight
             "p9,20160311090000,farm,1", "p9,20160311190000,farm,0",    # unknown station
             "p9,20160311,north,1", "p9,20160311100000,north", "", "p9,20160399100000,north,0"]
    stations = mobility.parse_station_log(_log(spark, extra))
    assert stations.count() == 2 * len(VISITS) + 5
    d = mobility.dwell(stations)
    bal = {(r.phone, r.station_id): r.balanced for r in d.collect()}
    assert bal[("p7", "quay")] is False and bal[("p9", "north")] is True
    coords = spark.createDataFrame([("north", 8.25, 53.5), ("pier", None, None)],
                                   "station_id string, lon double, lat double")
    top = mobility.top_stations(mobility.dwell_with_coords(d, coords), 2)
    got = {(r.phone, r.rank): r.station_id for r in top.collect()}
    # The farm holds p9's longest stay but is unknown, so north takes rank 1.
    assert got[("p9", 1)] == "north" and ("p9", 2) not in got
    assert got[("p7", 2)] == "pier"


def test_text_lines_are_written(spark, sf001):
    jobs.user_top_stations(spark, sf001)
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    files = glob.glob(f"{root}/eventlens/user_top_stations/*/text/part-*")
    lines = [ln for f in files for ln in open(f, encoding="utf-8").read().splitlines()]
    assert lines and all(ln.startswith("(") and ln.endswith(")") for ln in lines)


def test_top_stations_are_limited_before_the_shuffle(spark, sf001):
    dwell = jobs.station_dwell(spark, sf001)
    coords = jobs.base_stations(spark, sf001)
    for df in [mobility.top_stations(dwell, 2),
               mobility.top_stations(mobility.dwell_with_coords(dwell, coords), 2)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "WindowGroupLimit" in plan and "NestedLoop" not in plan
