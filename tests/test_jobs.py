"""What the jobs do besides their result: files, quarantine, reruns and refusals."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from luxgrid.plans import audit, inequality, ingest, stack
from luxgrid.plans.common import write_single_csv
from luxgrid.session import job_path
from luxgrid.sources.tables import read_table


@pytest.fixture
def base(small):
    """A copy of the smallest tables that a test may change."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("light_tiles", "pop_tiles", "zone_cells", "stack_chunks", "light_archive", "pop_archive", "zone_parents",
                  "zone_shapes", "grids"):
        shutil.copyfile(f"{small}/{table}.parquet", f"{folder}/{table}.parquet")
    return folder


def replace(spark, base, table, rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows.coalesce(1).write.parquet(f"{folder}/new")
    shutil.copyfile(glob.glob(f"{folder}/new/*.parquet")[0], f"{base}/{table}.parquet")
    spark.catalog.refreshByPath(f"{base}/{table}.parquet")


def files(path):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_incomplete_zone_tile_is_refused(spark, small, base):
    replace(spark, base, "zone_cells", read_table(spark, small, "zone_cells").where("not (px = 7 and tile_col = 3)"))
    with pytest.raises(ingest.ZoneTileError):
        ingest.zone_cells_ingest(spark, base)


def test_incomplete_deliveries_are_quarantined(spark, base):
    short = [(2013, 0, 0, 16, 16, [1.0], None, "made-up-short-file")]
    tiles = read_table(spark, base, "light_tiles")
    replace(spark, base, "light_tiles", tiles.union(spark.createDataFrame(short, tiles.schema)))
    ingest.tile_delivery_ingest(spark, base, f"{base}/out")
    refused = spark.read.parquet(f"{base}/out/quarantine").where("source_file = 'made-up-short-file'").first()
    assert (refused.n_elements, refused.n_expected) == (1, 256)
    assert os.path.isdir(f"{base}/out/tiles/layer=light/year=2013")


def test_malformed_chunks_are_rejected(spark, base):
    chunks = read_table(spark, base, "stack_chunks")
    bad = spark.createDataFrame([(987654, 0, 0, 2, 2, [[1.0], [1.0]], "made-up-short-chunk")], chunks.schema)
    replace(spark, base, "stack_chunks", chunks.union(bad))
    stack.stack_ingest(spark, base, f"{base}/out")
    assert 987654 in {r.chunk_seq for r in spark.read.parquet(f"{base}/out_rejected").collect()}


def test_rerun_replaces_one_output(spark, base):
    ingest.wealth_raster_job(spark, base)
    path = job_path(spark, "wealth_raster", base)
    first = files(path)
    ingest.wealth_raster_job(spark, base)
    assert len(files(path)) == len(first) and not files(path).keys() & first.keys()
    assert all(len(glob.glob(f"{folder}/*.parquet")) == 1 for folder in glob.glob(f"{path}/year=2013/tile_row=*"))
    assert path != job_path(spark, "wealth_raster", base + "2")


def test_rerun_of_one_year_leaves_the_others(spark, base):
    out = f"{base}/years"
    ingest.wealth_raster_all_years(spark, base, out)
    first = files(out)
    ingest.wealth_raster_all_years(spark, base, out, year=2013)
    kept = {p for p, t in files(out).items() if first.get(p) == t}
    assert kept == {p for p in first if "year=2012" in p} and kept


def test_year_rebuilt_after_corrections(spark, base):
    found = ingest.wealth_year_rerun_job(spark, base)
    late = ingest.wealth_years(spark, base, [2013])
    early = ingest.wealth_years(spark, base, [2012], ingest.UPSERT_CUTOFF)
    assert found.where("year = 2013").exceptAll(late).isEmpty() and late.exceptAll(found).isEmpty()
    assert found.where("year = 2012").exceptAll(early).isEmpty() and early.exceptAll(found).isEmpty()


def test_repeated_merge_changes_nothing(spark, base):
    first = {tuple(r) for r in ingest.late_tile_upsert(spark, base).collect()}
    assert {tuple(r) for r in ingest.late_tile_upsert(spark, base).collect()} == first


def test_histogram_broadcasts_only_the_bounds(spark, small):
    query = audit.band_histogram(spark, small)
    query.collect()
    plan = query._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan and "BuildLeft" not in plan


def test_unset_folder_is_an_error(spark, small, monkeypatch):
    known = type(spark.conf).get
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, *default: (
        None if key == "spark.checkpoint.dir" else known(conf, key, *default)))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ingest.wealth_raster_job(spark, small)


def test_parts_of_the_overall_gini(spark, small):
    row = inequality.gini_between_within_by_zone(spark, small).first()
    assert row.gini == pytest.approx(inequality.gini_overall(spark, small).first().gini)
    assert min(row.between_zones, row.within_zones, row.overlap) >= 0 and row.n_zones > 1


def test_regions_and_trend(spark, small):
    tree = inequality.gini_by_zone_hierarchy(spark, small).toPandas()
    zones, regions = tree[tree.level == "zone"], tree[tree.level == "region"].set_index("code")
    flat = {r.code: r.gini for r in inequality.gini_by_zone(spark, small).collect()}
    assert dict(zip(zones.code, zones.gini)) == pytest.approx(flat)
    for region, own in zones.dropna(subset="parent_code").groupby("parent_code"):
        assert regions.n_cells[region] == own.n_cells.sum()
        assert len(own) > 1 or regions.gini[region] == pytest.approx(own.gini.iloc[0])
    trend = {r.code: r for r in inequality.gini_trend_by_zone(spark, small).collect()}
    for r in inequality.gini_by_zone_year(spark, small).where("year = 2013 and n_cells > 0").collect():
        assert trend[r.code].last_year == 2013 and trend[r.code].last_gini == pytest.approx(r.gini)


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("job, table, some", [
    (ingest.wealth_raster_job, "light_tiles", "tile_row = 1"),
    (ingest.wealth_raster_all_years, "light_tiles", "tile_row = 1 and year = 2012"),
    (ingest.tile_delivery_ingest, "light_tiles", "year = 2012"),
    (ingest.wealth_tiles, "pop_tiles", "tile_row = 1")])
def test_rerun_over_less_data_keeps_nothing_old(spark, small, base, job, table, some):
    job(spark, base)
    for condition in (some, "false"):
        replace(spark, base, table, read_table(spark, small, table).where(condition))
        assert same_rows(job(spark, base), job(spark, base, f"{base}/fresh-{condition[:5]}"))


def test_correction_from_before_the_cutoff(spark, small, base):
    ingest.late_tile_upsert(spark, base)
    tiles = read_table(spark, small, "light_tiles")
    first = tiles.where("size(cells) = 256").orderBy("loaded_at").limit(1)
    newer = first.withColumn("loaded_at", F.lit(ingest.UPSERT_CUTOFF) - F.expr("interval 1 day")).withColumn("source_file", F.lit("made-up"))
    replace(spark, base, "light_tiles", tiles.unionByName(newer))
    found = ingest.late_tile_upsert(spark, base)
    assert found.count() == found.select("layer", "year", "tile_col", "tile_row").distinct().count()


def test_one_csv_file_leaves_the_work_to_many_tasks(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    write_single_csv(spark.range(0, 8, 1, 8).select("id", task("id").alias("task")), f"{out}/csv")
    assert len(glob.glob(f"{out}/csv/part-*")) == 1
    assert spark.read.schema("id long, task long").csv(f"{out}/csv").select("task").distinct().count() == 8
