import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from turncost.functions.geo import haversine_m
from tests.brute import hav

CASES = [
    ((0, 0), (1, 0), 111319.4908),
    ((123, 60), (124, 60), 55659.2156),
    ((123, 60), (124, 61), 124080.6641),
    ((116.3, 39.9), (116.304, 39.9), 341.6017),
    ((116.3, 39.9), (116.3, 39.903), 333.9585),
    ((179.9995, 0), (-179.9995, 0), 111.3195),
    ((0, 0), (180, 0), 20037508.3428),
]


def test_known_distances(spark):
    df = spark.createDataFrame([(float(a[0]), float(a[1]), float(b[0]), float(b[1]), m) for a, b, m in CASES],
                               "lon1 double, lat1 double, lon2 double, lat2 double, m double")
    got = df.select(haversine_m("lon1", "lat1", "lon2", "lat2").alias("d"), "m").collect()
    for r in got:
        assert r.d == pytest.approx(r.m, abs=1e-4)


def test_null_coordinate_gives_null(spark):
    df = spark.createDataFrame([(None, 0.0, 1.0, 0.0)], "a double, b double, c double, d double")
    assert df.select(haversine_m("a", "b", "c", "d").alias("x")).first().x is None


coord = st.tuples(st.floats(-179.9, 179.9), st.floats(-85, 85))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(coord, coord), min_size=1, max_size=20))
def test_symmetric_and_matches_plain_python(spark, pairs):
    rows = [(a[0], a[1], b[0], b[1]) for a, b in pairs]
    df = spark.createDataFrame(rows, "x1 double, y1 double, x2 double, y2 double")
    got = df.select(haversine_m("x1", "y1", "x2", "y2").alias("ab"),
                    haversine_m("x2", "y2", "x1", "y1").alias("ba")).collect()
    for (x1, y1, x2, y2), r in zip(rows, got):
        assert r.ab == r.ba
        assert math.isclose(r.ab, hav(x1, y1, x2, y2), abs_tol=2e-4)


def test_clamps_antipodal_rounding(spark):
    df = spark.range(1).select(haversine_m(F.lit(0.0), F.lit(0.0), F.lit(180.0), F.lit(0.0)).alias("d"))
    assert not math.isnan(df.first().d)


def test_with_distance_and_views(spark):
    from turncost.functions.geo import with_distance
    from turncost.sources.tables import read_costs, register_views

    df = spark.createDataFrame([((0.0, 0.0), (1.0, 0.0))], "a struct<lon:double,lat:double>, b struct<lon:double,lat:double>")
    assert with_distance(df, "a", "b", "m").first().m == pytest.approx(111319.4908, abs=1e-4)
    costs = spark.createDataFrame([(1, 2, 3, 4, 5.0), (1, 2, 3, 5, None)],
                                  "intersection_id bigint, in_link bigint, out_link bigint, hour_of_day int, cost_s double")
    register_views(spark, stored_costs=costs)
    got = read_costs(spark, "stored_costs", ["hour_of_day", "cost_s"], "cost_s IS NOT NULL").collect()
    assert [tuple(r) for r in got] == [(4, 5.0)]
