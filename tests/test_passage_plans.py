"""What Spark plans for passages: each distance is computed once, no trip is copied around, tracks are decoded once."""

import json
import re

import pytest

from turncost import schemas
from turncost.operators import costs as C
from turncost.operators.passages import passage_costs, with_gate_details
from turncost.operators.tracks import match_movements
from turncost.plans.cost_jobs import cost_coverage_gaps
from turncost.plans.passages import gated_movements
from turncost.session import work_dir


@pytest.fixture(scope="module")
def tables(spark):
    """A made-up straight crossing and one made-up trip over it."""
    fix = {"lon": 0, "lat": 0, "DEVtimestamp": 1000, "GPStimestamp": 1543982400, "speed": 36}
    track = json.dumps({"101": {"lonlat": [fix]}, "202": {"lonlat": [fix]}, "303": {"lonlat": []}})
    return {
        "crossing_lines": spark.createDataFrame([("1->0->101:-0.002,0;0,0 202:0,0;0.002,0",),
                                                 ("2->0->101:-0.002,0;0,0 202:0,0;0.002,0",),
                                                 ("1->0->101:-0.002,0;0,0 404:0,0;0.002,0",)], schemas.CROSSING_LINES),
        "trips": spark.createDataFrame([(7, "V1", None, "101,202,303", track, None)], schemas.TRIPS),
        "road_links": spark.createDataFrame([(101, 1, 2, [(-0.002, 0.0), (0.0, 0.0)]),
                                             (202, 2, 3, [(0.0, 0.0), (0.002, 0.0)])], schemas.ROAD_LINKS),
        "turn_costs": spark.createDataFrame([(1, 101, 202, 4, 9.0), (1, 101, 202, 5, 9.0)], schemas.TURN_COSTS),
    }


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_distances_are_not_copied_into_the_filter_for_valid_costs(tables, capsys):
    gated = gated_movements(tables["crossing_lines"], tables["road_links"])
    matches = match_movements(tables["trips"].checkpoint(), gated, broadcast_moves=True)
    assert _plan(C.hourly_costs(passage_costs(with_gate_details(matches))), capsys).count("ASIN(") == 4


def test_movements_too_large_to_broadcast_meet_turns_not_whole_trips(tables, capsys):
    gated = gated_movements(tables["crossing_lines"], tables["road_links"])
    shuffled = match_movements(tables["trips"].checkpoint(), gated)
    whole = match_movements(tables["trips"], gated, broadcast_moves=True)
    assert shuffled.columns == whole.columns
    assert sorted(map(str, shuffled.collect())) == sorted(map(str, whole.collect()))
    assert {r.intersection_id for r in shuffled.collect()} == {1, 2}
    assert not re.search(r"hashpartitioning\(in_link#\d+L, \d+\)", _plan(shuffled, capsys))


def test_coverage_gaps_decode_the_trips_once(spark, tables, capsys):
    folder = work_dir(spark, "gaps-test")
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    gaps = cost_coverage_gaps(spark, folder)
    assert {(r.gap, r.intersection_id, r.hour_of_day) for r in gaps.collect()} == {("unobserved", 1, 5), ("unstored", 2, 4)}
    assert "from_json" not in _plan(gaps, capsys)
