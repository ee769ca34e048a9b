"""Jobs over the stored turn-cost table, each a function of (spark, folder).

Each job that stores something creates a fresh warehouse under the shared checkpoint
folder, loads the given ``turn_costs`` into it, runs, and returns what it reads back.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turncost import schemas
from turncost.operators import costs as C
from turncost.operators.crossings import movements, parse_crossings
from turncost.plans import passages as P
from turncost.plans.daily import blend_load_days
from turncost.plans.jobs import MOVEMENTS_CTES, MOVEMENTS_SELECT
from turncost.plans.refresh import load_costs, refresh_costs
from turncost.session import work_dir
from turncost.sources.inputs import read_input, read_trips
from turncost.sources.tables import append_rows, create_append_table
from turncost.sources.warehouse import Warehouse

MOVE_KEY = ["intersection_id", "in_link", "out_link"]


def new_warehouse(spark: SparkSession, label: str, catalog: bool = False) -> Warehouse:
    """A fresh warehouse folder (and catalog database when asked) for one job run."""
    db = f"turncost_{label}_{uuid.uuid4().hex[:8]}" if catalog else None
    return Warehouse(spark, work_dir(spark, label), database=db)


def _inputs(spark, folder):
    return tuple(read_input(spark, folder, n) for n in ("crossing_lines", "trips", "road_links", "turn_costs"))


def turn_cost_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Blend every load day's trips, read from a table of a named database, into the stored costs, in order.

    Returns the cost table as SQL finds it under its name.
    """
    wh = new_warehouse(spark, "daily", catalog=True)
    lines, _, links, stored = _inputs(spark, folder)
    load_costs(wh, stored)
    trips = wh.qualified("trips")
    spark.sql(f"CREATE TABLE {trips} USING parquet OPTIONS (path '{folder.rstrip('/')}/trips.parquet')")
    blend_load_days(wh, lines, read_trips(spark, trips), links)
    return spark.table(wh.qualified("turn_costs"))


def blend_weight_backtest(spark: SparkSession, folder: str, test_from: str = "2026-03-22T16:00:00+00:00") -> DataFrame:
    """How well each blend of stored costs and the means before ``test_from`` predicts the passages after it."""
    lines, trips, links, stored = _inputs(spark, folder)
    start = int(datetime.fromisoformat(test_from).timestamp())
    return C.backtest_weights(P.passages(lines, trips, links), stored, start, tuple(range(0, 101, 10)))


def turn_cost_refresh(spark: SparkSession, folder: str, insert_new: bool = False) -> DataFrame:
    """Blend this run's hourly means 50/50 into the stored costs and publish the new version."""
    lines, trips, links, stored = _inputs(spark, folder)
    wh = new_warehouse(spark, "refresh")
    load_costs(wh, stored)
    return refresh_costs(spark, wh, lines, trips, links, insert_new=insert_new)


def turn_cost_refresh_cold_start(spark: SparkSession, folder: str) -> DataFrame:
    """The refresh with observed-but-unstored movement hours added and NULL costs filled."""
    return turn_cost_refresh(spark, folder, insert_new=True)


def cost_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Old and new cost of every stored key that one refresh changed."""
    lines, trips, links, stored = _inputs(spark, folder)
    gated = P.gated_movements(lines, links)
    # Read twice below; the trips are decoded once.
    hourly = C.hourly_costs(P.passages(lines, trips, links, gated=gated)).checkpoint(eager=True)
    new = C.blend_costs(stored, hourly)
    return C.change_report(stored, new, hourly)


def cost_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stored keys never observed, and observed movement-hours missing from the store."""
    lines, trips, links, stored = _inputs(spark, folder)
    gated = P.gated_movements(lines, links)
    # Read twice below; the trips are decoded once.
    hourly = C.hourly_costs(P.passages(lines, trips, links, gated=gated)).checkpoint(eager=True)
    return C.coverage_gaps(stored, hourly, gated.select(*MOVE_KEY))


def cost_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the refreshed table in key order."""
    return C.preview(turn_cost_refresh(spark, folder), n)


def stale_movement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored link pairs that no current crossing line defines, with adjacency and stored hours."""
    lines, _, links, stored = _inputs(spark, folder)
    moves = movements(parse_crossings(lines)).select(*MOVE_KEY)
    triples = stored.groupBy(*MOVE_KEY).agg(F.count(F.lit(1)).alias("hours_n"))
    stale = triples.join(moves, MOVE_KEY, "left_anti")
    a = links.select(F.col("link_id").alias("in_link"), F.col("to_node").alias("_in_to"))
    b = links.select(F.col("link_id").alias("out_link"), F.col("from_node").alias("_out_from"))
    j = stale.join(a, "in_link", "left").join(b, "out_link", "left")
    adjacent = F.coalesce(F.col("_in_to") == F.col("_out_from"), F.lit(False))
    return j.select(*MOVE_KEY, adjacent.alias("adjacent"), "hours_n")


def cost_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Create the keyed cost table if absent, load the stored costs, load them again."""
    stored = read_input(spark, folder, "turn_costs")
    wh = new_warehouse(spark, "costload", catalog=True)
    load_costs(wh, stored)
    return load_costs(wh, stored)


def cost_table_truncate(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cost table, then empty it while keeping its schema."""
    stored = read_input(spark, folder, "turn_costs")
    wh = new_warehouse(spark, "costtrunc", catalog=True)
    load_costs(wh, stored)
    wh.truncate("turn_costs")
    return wh.read("turn_costs")


def upsert_costs(spark: SparkSession, folder: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the stored costs by key; returns the merged table."""
    stored = read_input(spark, folder, "turn_costs")
    wh = new_warehouse(spark, "costupsert")
    load_costs(wh, stored)
    wh.upsert("turn_costs", batch.select(*[f.name for f in schemas.TURN_COSTS.fields]), schemas.COST_KEY)
    return wh.read("turn_costs")


def passage_append(spark: SparkSession, folder: str, runs: int = 1) -> DataFrame:
    """Append the valid passages of a run to a warehouse passage table, ``runs`` times."""
    lines, trips, links, _ = _inputs(spark, folder)
    wh = new_warehouse(spark, "passages", catalog=True)
    table = wh.qualified("passages")
    create_append_table(spark, table, schemas.PASSAGE_TABLE, f"{wh.root}/passages")
    p = C.valid_passages(P.passages(lines, trips, links))
    batch = p.select("intersection_id", "in_link", "out_link", "gps_ts", "cost_s")
    for _ in range(runs):
        append_rows(batch, table)
    spark.sql(f"REFRESH TABLE {table}")
    return spark.table(table)


# Expected-result SQL (DuckDB dialect): stored link pairs that no current movement defines.
STALE_MOVEMENT_REPORT_SQL = MOVEMENTS_CTES + ", moves AS (" + MOVEMENTS_SELECT + """),
triples AS (SELECT intersection_id, in_link, out_link, count(*) AS hours_n FROM turn_costs GROUP BY ALL),
stale AS (SELECT t.* FROM triples t ANTI JOIN moves m USING (intersection_id, in_link, out_link))
SELECT s.intersection_id, s.in_link, s.out_link,
       coalesce(a.to_node = b.from_node, false) AS adjacent, s.hours_n
FROM stale s LEFT JOIN road_links a ON a.link_id = s.in_link LEFT JOIN road_links b ON b.link_id = s.out_link
"""

COST_TABLE_LOAD_SQL = "SELECT intersection_id, in_link, out_link, hour_of_day, cost_s FROM turn_costs"
COST_TABLE_TRUNCATE_SQL = COST_TABLE_LOAD_SQL + " WHERE false"
