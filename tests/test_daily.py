"""The daily run: each load day once, in order, whatever runs it is split into."""

import datetime as dt

import pytest

from turncost.plans.daily import blend_in_order


def _rows(df):
    return sorted((*r[:4], r[4] and round(r[4], 9)) for r in df.collect())


def test_costs_move_half_way_to_each_day_in_order(spark):
    stored = spark.createDataFrame([(9, 1, 2, 8, 16.0), (9, 1, 2, 9, None), (9, 1, 3, 8, 5.0)],
                                   "intersection_id int, in_link int, out_link int, hour_of_day int, cost_s double")
    day = lambda d: dt.date(2026, 3, d)
    daily = spark.createDataFrame([(day(3), 1, 2, 8, 0.0), (day(2), 1, 2, 8, 32.0), (day(2), 1, 2, 9, 4.0), (day(2), 7, 7, 7, 1.0)],
                                  "load_day date, in_link int, out_link int, hour_of_day int, mean_cost_s double")
    assert _rows(blend_in_order(stored, daily)) == [(9, 1, 2, 8, 12.0), (9, 1, 2, 9, None), (9, 1, 3, 8, 5.0)]
