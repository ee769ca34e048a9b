import pytest
from pyspark.sql import functions as F

from turncost import schemas
from turncost.plans.archive_jobs import delete_where, drop_column_group, load_archive, read_road_lookup
from turncost.session import work_dir
from turncost.sources.warehouse import Warehouse


def _wh(spark, catalog=False):
    import uuid
    return Warehouse(spark, work_dir(spark, "wh-test"), f"wt_{uuid.uuid4().hex[:8]}" if catalog else None)


def _costs(spark, rows):
    return spark.createDataFrame(rows, schemas.TURN_COSTS)


def _archive_rows(spark):
    # Archive rows made up for the test: a repeated key and a NULL key part.
    track = ("1,1", "2026-03-01 00:00:00", "10", "1", "0", "0", "RD1")
    travel = ("n", "1", "1", "1", "1", "1", "1", "1", "1")
    rows = [("0108", "2026", "1,1", "T1", "R1", track, travel, ("R1",)),
            ("0108", "2026", "1,2", "T1", "R1", track, travel, ("R1",)),
            ("0109", "2026", "1,1", "T1", "R1", track, travel, ("R1",)),
            ("0109", "2026", "1,1", "T1", "R1", track, travel, ("R1",)),
            ("0110", "2026", None, "T1", "R1", track, travel, ("R1",))]
    return spark.createDataFrame(rows, schemas.TRAVEL_ARCHIVE)


def test_archive_load_partitions_delete_and_drop_group(spark):
    wh = _wh(spark, catalog=True)
    out = load_archive(wh, _archive_rows(spark))
    assert out.count() == 3 and out.columns[0] == "day_hour"
    assert sorted(r.day_hour for r in out.select("day_hour").distinct().collect()) == ["0108", "0109"]
    delete_where(wh, "travel_archive", F.col("day_hour") == "0108")
    left = wh.read("travel_archive")
    assert [r.day_hour for r in left.collect()] == ["0109"]
    assert spark.table(wh.qualified("travel_archive")).count() == 1
    with pytest.raises(ValueError):
        drop_column_group(wh, "travel_archive", "traffic")
    assert "travel" in wh.read("travel_archive").columns
    drop_column_group(wh, "travel_archive", "travel")
    assert wh.read("travel_archive").columns == ["day_hour", "year", "lonlat", "ternimated", "route_id", "track",
                                                 "original"]


def test_null_predicate_keeps_rows(spark):
    wh = _wh(spark)
    load_archive(wh, _archive_rows(spark))
    delete_where(wh, "travel_archive", F.col("track.hdop") > F.lit(None).cast("double"))
    assert wh.read("travel_archive").count() == 3


def test_road_lookup_follows_the_archive(spark, sf0001):
    wh = _wh(spark)
    archive = spark.read.parquet(f"{sf0001}/travel_archive.parquet")
    load_archive(wh, archive)
    before = read_road_lookup(wh).count()
    built = wh.current("road_lookup")["version"]
    read_road_lookup(wh)
    assert wh.current("road_lookup")["version"] == built
    hour = archive.where("track.road_id <> ''").head().day_hour
    delete_where(wh, "travel_archive", F.col("day_hour") == hour)
    assert 0 < read_road_lookup(wh).count() < before
    assert wh.current("road_lookup")["version"] > built


def _files(df):
    """The names of a table's files by day_hour."""
    rows = df.select("day_hour", F.col("_metadata.file_path").alias("file")).distinct().collect()
    return {hour: {r.file for r in rows if r.day_hour == hour} for hour in {r.day_hour for r in rows}}


@pytest.mark.parametrize("catalog", [False, True])
def test_only_changed_partitions_are_written(spark, catalog):
    wh = _wh(spark, catalog)
    track, travel = ("1,1", None, "10", "1", "0", "0", "RD1"), (None,) * 9
    row = lambda hour, place, road="RD1": (hour, "2026", place, "T1", "R1", (*track[:-1], road), travel, None)
    table = lambda rows: spark.createDataFrame(rows, schemas.TRAVEL_ARCHIVE)
    hours = ["0108", "0109", "0110", "a'b=c/d e%"]  # The last one is made up to have characters that folder names can't.
    first = load_archive(wh, table([row(h, p) for h in hours for p in "xy"]))
    lookup, before = read_road_lookup(wh), _files(first)
    copied = _files(lookup)

    load_archive(wh, table([row("0109", "x", "RD2"), row("0111", "x")]))
    delete_where(wh, "travel_archive", (F.col("day_hour") == "0108") | F.lit(None).cast("boolean"))
    now = wh.read("travel_archive")
    after = _files(now)
    assert after.keys() == {*hours[1:], "0111"}
    assert all(after[h] == before[h] for h in hours[2:]) and not after["0109"] & before["0109"]
    assert {(r.day_hour, r.lonlat, r.track.road_id) for r in now.collect()} == {
        ("0109", "x", "RD2"), ("0111", "x", "RD1"), *((h, p, "RD1") for h in hours[1:] for p in "xy")} - {("0109", "x", "RD1")}
    assert first.count() == 8  # Read before the changes.

    copy = read_road_lookup(wh)
    assert all(_files(copy)[h] == copied[h] for h in hours[2:]) and _files(copy).keys() == after.keys()
    assert {(r.day_hour, r.lonlat, r.road_id) for r in copy.collect()} == {
        (r.day_hour, r.lonlat, r.track.road_id) for r in now.collect()}

    version = wh.current("travel_archive")["version"]
    delete_where(wh, "travel_archive", F.col("lonlat") == "nowhere")
    assert wh.current("travel_archive")["version"] == version
    if catalog:
        assert spark.table(wh.qualified("travel_archive")).count() == now.count()
    # Another session's catalog doesn't know the versions.
    spark.sql(f"DROP TABLE {wh._version_name('travel_archive', wh.current('travel_archive'))}")
    again = Warehouse(spark, wh.root, wh.database).read("travel_archive")
    assert _files(again) == after


def test_a_key_that_moves_to_another_partition_is_replaced(spark):
    wh = _wh(spark)
    table = lambda rows: spark.createDataFrame(rows, "id int, part int, name string")
    wh.publish("moving", table([(1, 1, "a"), (2, 1, "b"), (3, 2, "c"), (4, None, "d"), (5, 3, "e")]), partition_by=["part"])
    before = wh.current("moving")["partitions"]
    wh.upsert("moving", table([(1, 2, "A"), (4, 4, "D")]), ["id"])
    assert sorted(map(tuple, wh.read("moving").collect())) == [(1, 2, "A"), (2, 1, "b"), (3, 2, "c"), (4, 4, "D"), (5, 3, "e")]
    after = wh.current("moving")["partitions"]
    assert after["part=3"] == before["part=3"] and after.keys() == {"part=1", "part=2", "part=3", "part=4"}
