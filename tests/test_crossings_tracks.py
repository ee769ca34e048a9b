import contextlib
import io
import json

from pyspark.sql import functions as F

from turncost import schemas
from turncost.operators.crossings import movements, parse_crossings
from turncost.operators import tracks
from turncost.operators.tracks import decode_tracks, match_movements, track_fixes, trips_mentioning
from turncost.plans import jobs


def _parse(spark, lines):
    return parse_crossings(spark.createDataFrame([(x,) for x in lines], schemas.CROSSING_LINES)).collect()


def test_reject_reasons(spark):
    # Crossing lines made up for the test, each broken in one way.
    rows = _parse(spark, ["", "   \r", "X5->1->1:0,0;1,1 2:1,1;2,2", "5->1:0,0;1,1 2:1,1;2,2",
                          "5->1->1:0,0;1,1", "5->1->1:0,0 2:1,1;2,2", "5->1->1:0,a;1,1 2:1,1;2,2",
                          None, "5->1->1:0,0;1,1 2:1,1;2,2 \r"])
    assert [r.reject_reason for r in rows] == ["blank", "blank", "bad id", "missing field", "bad link", "bad link",
                                               "bad link", "blank", None]
    good = rows[-1]
    assert good.intersection_id == 5 and good.signal == "1"
    assert [lk.link_id for lk in good.links] == [1, 2]
    assert good.raw.endswith("\r")


def test_movement_anchors_inner_link_and_repeats(spark):
    line = "7->1->812:10.5,47.1;10.6,47.2 55:1,1;2,2 930:10.7,47.3;10.8,47.5;10.9,47.4"
    m = movements(parse_crossings(spark.createDataFrame([(line,), (line,)], schemas.CROSSING_LINES))).collect()
    assert len(m) == 1
    r = m[0]
    assert (r.in_link, r.out_link) == (812, 930)
    assert (r.in_lon, r.in_lat) == (10.6, 47.2)
    assert (r.out_lon, r.out_lat) == (10.7, 47.3)


def _trips(spark, docs):
    return spark.createDataFrame([(i, "V", None, "x", d, None) for i, d in enumerate(docs)], schemas.TRIPS)


def test_text_after_the_track_makes_it_invalid(spark):
    # Made-up damaged documents.
    good = '{"1":{"lonlat":[{"lon":1,"lat":1}]}}'
    docs = [good, f" {good}\n", good + " xyz", good + good, good + ', "x": 1', good + "," + good, "5", "", None]
    rows = decode_tracks(_trips(spark, docs)).orderBy("trip_id").collect()
    assert [r["track"] is not None for r in rows] == [True, True] + [False] * 7


def test_decode_variants(spark):
    # Made-up track documents exercising the tolerated encodings.
    inner = json.dumps({"lonlat": [{"lon": -1.5, "lat": 2, "DEVtimestamp": 5, "GPStimestamp": 6, "speed": 7}]})
    docs = [
        '{"101":{"lonlat":[{"lon":"113.5","lat":22.5,"DEVtimestamp":"10","GPStimestamp":11,"speed":"36.5"}]}}',
        json.dumps({"202": inner}),
        '{"303":{"lonlat":[{"lon":1,"lat":1}]},"303":{"lonlat":[{"lon":9,"lat":9}]}}',
        '{"404":{"lonlat":[]}}',
        '{"505":',
        None,
        '{}',
        '{"abc":{"lonlat":[{"lon":1,"lat":1}]},"606":{"lonlat":[{"lon":null,"lat":"x","speed":null}]}}',
    ]
    rows = {(r.trip_id, r.link_id, r.pos): r for r in track_fixes(_trips(spark, docs)).collect()}
    assert rows[(0, 101, 1)].lon == 113.5 and rows[(0, 101, 1)].dev_ts == 10 and rows[(0, 101, 1)].speed_kmh == 36.5
    assert rows[(1, 202, 1)].lon == -1.5 and rows[(1, 202, 1)].gps_ts == 6
    assert rows[(2, 303, 1)].lon == 1.0 and (2, 303, 2) not in rows
    assert not any(k[0] in (3, 4, 5, 6) for k in rows)
    assert rows[(7, 606, 1)].lon is None and rows[(7, 606, 1)].lat is None
    assert len(rows) == 4


def test_only_documents_of_other_types_are_parsed_leniently(spark, monkeypatch):
    # Made-up documents; the last three don't fit the plain types.
    plain = ['{"1":{"lonlat":[{"lon":"113.5","lat":-0.5,"DEVtimestamp":"10","GPStimestamp":11,"speed":0}]}, "x":{}, "1":{}}',
             '{"2":{"lonlat":[{"lon":null,"lat":"0"},{}]},"3":null}', '{}']
    other = ['{"4":{"lonlat":[{"lon":"east","lat":"007","DEVtimestamp":10.5,"speed":" 1 "}]}}',
             '{"5":"{\\"lonlat\\":[{\\"lon\\":1}]}"}', '{"6":{"lonlat":[{"lon":1}]}']
    trips = _trips(spark, plain + other)
    lenient = trips.select("trip_id", tracks._lenient_track(trips["matgps"]).alias("track")).orderBy("trip_id").collect()
    assert decode_tracks(trips, ["trip_id"]).orderBy("trip_id").collect() == lenient
    monkeypatch.setattr(tracks, "_lenient_track", lambda matgps: F.lit(None).cast(tracks.TRACK_TYPE))
    strict = decode_tracks(trips, ["trip_id"]).orderBy("trip_id").collect()
    assert strict[:3] == lenient[:3] and [r.track for r in strict[3:]] == [None] * 3


def test_exact_keys_versus_substring_filter(spark):
    # A made-up track whose key 1012 contains the text of link 101.
    doc = '{"1012":{"lonlat":[{"lon":0,"lat":0}]},"202":{"lonlat":[{"lon":0,"lat":0}]}}'
    trips = spark.createDataFrame([(1, "V", None, "1012,202", doc, None)], schemas.TRIPS)
    moves = spark.createDataFrame([(9, 101, 0.0, 0.0, 202, 0.0, 0.0)],
                                  "intersection_id bigint, in_link bigint, in_lon double, in_lat double, "
                                  "out_link bigint, out_lon double, out_lat double")
    assert trips_mentioning(trips, 101, 202).count() == 1
    assert match_movements(trips, moves).count() == 0


def test_fix_positions_and_empty_exit(spark):
    doc = ('{"1":{"lonlat":[{"lon":1,"lat":1,"GPStimestamp":9},{"lon":2,"lat":2,"GPStimestamp":3}]},'
           '"2":{"lonlat":[]}}')
    trips = spark.createDataFrame([(1, "V", None, "1,2", doc, None), (1, "V", None, "1,2", doc, None)], schemas.TRIPS)
    moves = spark.createDataFrame([(9, 1, 0.0, 0.0, 2, 0.0, 0.0)],
                                  "intersection_id bigint, in_link bigint, in_lon double, in_lat double, "
                                  "out_link bigint, out_lon double, out_lat double")
    m = match_movements(trips, moves).collect()
    assert len(m) == 2
    assert m[0].entry_fix.lon == 2.0 and m[0].exit_fix is None


def test_hourly_costs_decode_each_track_once(spark, sf0001):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        jobs.hourly_turn_costs(spark, sf0001).explain("extended")
    optimized = plan.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert sum("from_json" in line for line in optimized.splitlines()) == 1
