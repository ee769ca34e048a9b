"""The straight crossing on the equator, checked by hand.

Entry link 101 runs from lon -0.002 to 0, exit link 202 from 0 to 0.002, both at 36 km/h.
"""

import json

import pytest

from turncost import schemas
from turncost.operators import costs as C
from turncost.plans.passages import passage_details, passages

LINE = "1->0->101:-0.002,0;0,0 202:0,0;0.002,0"
GPS0 = 1543982400


def _links(spark):
    return spark.createDataFrame([
        (101, 1, 2, [(-0.002, 0.0), (0.0, 0.0)]),
        (202, 2, 3, [(0.0, 0.0), (0.002, 0.0)]),
    ], schemas.ROAD_LINKS)


def _trip(tid, lon_in, lon_out):
    """A made-up trip with one fix on each link."""
    doc = {"101": {"lonlat": [{"lon": lon_in, "lat": 0, "DEVtimestamp": 1000, "GPStimestamp": GPS0, "speed": 36}]},
           "202": {"lonlat": [{"lon": lon_out, "lat": 0, "DEVtimestamp": 1030, "GPStimestamp": GPS0 + 30,
                               "speed": 36}]}}
    return (tid, "V1", None, "101,202", json.dumps(doc), None)


@pytest.fixture(scope="module")
def frames(spark):
    lines = spark.createDataFrame([(LINE,)], schemas.CROSSING_LINES)
    trips = spark.createDataFrame([_trip(1, -0.0009, 0.0009), _trip(2, -0.00045, 0.00045),
                                   _trip(3, -0.0002, 0.0002)], schemas.TRIPS)
    return lines, trips, _links(spark)


def test_gates_and_costs(frames):
    lines, trips, links = frames
    d = {r.trip_id: r for r in passage_details(lines, trips, links).collect()}
    assert d[1].in_gate.lon == pytest.approx(-0.000449157642, abs=1e-11)
    assert d[1].out_gate.lon == pytest.approx(0.000449157642, abs=1e-11)
    assert d[1].in_anchor_m == pytest.approx(100.1875, abs=1e-4)
    assert d[1].in_gate_m == pytest.approx(50.1875, abs=1e-4)
    assert d[1].entry_time == pytest.approx(1005.01875, abs=1e-5)
    assert d[1].exit_time == pytest.approx(1024.98125, abs=1e-5)
    assert d[2].entry_time == 1000 and d[2].exit_time == 1030
    assert d[3].entry_time == pytest.approx(997.22639, abs=1e-5)
    assert d[3].exit_time == pytest.approx(1032.77361, abs=1e-5)


def test_hour_and_mean(frames):
    lines, trips, links = frames
    p = passages(lines, trips, links)
    costs = sorted(r.cost_s for r in p.collect())
    assert costs == pytest.approx([19.9625, 30.0, 35.54722], abs=1e-5)
    assert {r.hour_of_day for r in p.collect()} == {4}
    local = passages(lines, trips, links, tz="Asia/Shanghai")
    assert {r.hour_of_day for r in local.collect()} == {12}
    h = C.hourly_costs(p).first()
    assert h.mean_cost_s == pytest.approx(28.50324, abs=1e-5) and h.passages_n == 3


def _history(spark, rows):
    return spark.createDataFrame(rows, schemas.TURN_COSTS)


def test_blend_table(spark, frames):
    lines, trips, links = frames
    hourly = C.hourly_costs(passages(lines, trips, links))
    moves = spark.createDataFrame([(1, 101, 202)], "intersection_id bigint, in_link bigint, out_link bigint")
    hist = _history(spark, [(1, 101, 202, 4, 40.0), (1, 101, 202, 5, 40.0), (2, 101, 202, 4, None)])
    plain = {(r.intersection_id, r.hour_of_day): r.cost_s for r in C.blend_costs(hist, hourly).collect()}
    assert plain[(1, 4)] == pytest.approx(34.25162, abs=1e-5)
    assert plain[(1, 5)] == 40.0
    assert plain[(2, 4)] is None
    cold = {(r.intersection_id, r.hour_of_day): r.cost_s
            for r in C.blend_costs(hist, hourly, insert_new=True, moves=moves).collect()}
    assert cold[(2, 4)] == pytest.approx(28.50324, abs=1e-5)
    assert cold[(1, 4)] == pytest.approx(34.25162, abs=1e-5)
    assert len(cold) == 3
    empty = _history(spark, [])
    assert C.blend_costs(empty, hourly).count() == 0
    added = C.blend_costs(_history(spark, [(1, 101, 202, 5, 40.0)]), hourly, insert_new=True, moves=moves)
    assert {(r.hour_of_day, round(r.cost_s, 5)) for r in added.collect()} == {(5, 40.0), (4, 28.50324)}


def test_blending_twice_halves_the_gap(spark, frames):
    lines, trips, links = frames
    hourly = C.hourly_costs(passages(lines, trips, links))
    once = C.blend_costs(_history(spark, [(1, 101, 202, 4, 40.0)]), hourly)
    twice = C.blend_costs(once, hourly)
    assert twice.first().cost_s == pytest.approx(31.37743, abs=1e-5)


def test_shared_link_pair_updates_every_intersection(spark, frames):
    lines, trips, links = frames
    hourly = C.hourly_costs(passages(lines, trips, links))
    hist = _history(spark, [(1, 101, 202, 4, 40.0), (9, 101, 202, 4, 20.0)])
    got = {r.intersection_id: r.cost_s for r in C.blend_costs(hist, hourly).collect()}
    assert got[1] == pytest.approx(34.25162, abs=1e-5)
    assert got[9] == pytest.approx(24.25162, abs=1e-5)


def test_speed_zero_inside_band_kept_outside_rejected(spark):
    lines = spark.createDataFrame([(LINE,)], schemas.CROSSING_LINES)
    t_in = _trip(1, -0.00045, 0.00045)
    t_out = _trip(2, -0.0009, 0.0009)
    trips = spark.createDataFrame([(t[0], t[1], t[2], t[3], t[4].replace('"speed": 36', '"speed": 0'), t[5])
                                   for t in (t_in, t_out)], schemas.TRIPS)
    got = {r.trip_id: r for r in passages(lines, trips, _links(spark)).collect()}
    assert got[1].cost_s == 30.0 and got[1].reject_reason is None
    assert got[2].cost_s is None and got[2].reject_reason == "bad entry speed"
