"""Streamed deliveries: arrival in several parts, a stop between them and replays
must end in the same tables as the batch jobs over all deliveries."""

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F
from luxgrid.plans.inequality import gini_by_zone
from luxgrid.sources.deliveries import LAYER_KEY, clean_tile_table
from luxgrid.sources.tables import read_all_deliveries, read_table
from luxgrid.sources.tilestore import TileStore, touched_folders
from luxgrid.streaming.deliveries import gini_by_zone_stream, growth_by_zone_stream, tile_delivery_stream


def _split_copy(spark, src, parts):
    """Copy the delivery tables into folders written in ``parts`` arrivals, the
    oldest loaded_at first and the newest (the corrections) last; the zone
    raster is copied as it is."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read_table(spark, src, "zone_cells").write.parquet(f"{base}/zone_cells.parquet")
    arrivals = []
    for table in ("light_tiles", "pop_tiles"):
        df = read_table(spark, src, table)
        ts = F.unix_timestamp("loaded_at")
        lo, hi = df.select(F.min(ts), F.max(ts)).first()
        step = (hi - lo) / parts + 1
        tagged = df.withColumn("_part", F.floor((ts - F.lit(lo)) / F.lit(step)).cast("int"))
        arrivals.append((table, tagged))
    return base, arrivals


def _deliver(arrivals, base, part):
    for table, tagged in arrivals:
        (tagged.where(F.col("_part") == part).drop("_part")
         .write.mode("append").parquet(f"{base}/{table}.parquet"))


def _rows(df, keys):
    return sorted(tuple(r) for r in df.select(*keys, *[c for c in df.columns if c not in keys]).collect())


def test_tile_stream_with_stop_and_replay_equals_batch(spark, small):
    base, arrivals = _split_copy(spark, small, 3)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    keys = ["layer", "year", "tile_col", "tile_row"]
    _deliver(arrivals, base, 0)
    first = tile_delivery_stream(spark, base, state)
    assert first.count() > 0
    _deliver(arrivals, base, 1)
    _deliver(arrivals, base, 2)
    final = tile_delivery_stream(spark, base, state)
    replay = tile_delivery_stream(spark, base, state)
    want = clean_tile_table(read_all_deliveries(spark, small))
    assert _rows(final, keys) == _rows(want, keys)
    assert _rows(replay, keys) == _rows(want, keys)


def test_merge_reads_only_touched_blocks(spark, small, tmp_path, capsys):
    store = TileStore(spark, str(tmp_path / "store"))
    deliveries = read_all_deliveries(spark, small)
    store.upsert(deliveries.unionByName(deliveries.withColumn("tile_col", F.col("tile_col") + 1000)), "first")
    keys = deliveries.where("layer = 'pop' AND year = 2013").select(*LAYER_KEY).distinct()
    touched = store.current(keys)
    assert touched.count() == keys.count()
    files = store.stored_rows().where(touched_folders(keys)).select(F.input_file_name()).distinct().collect()
    assert files and all("layer=pop/year=2013/block=0_0/" in f[0] for f in files)
    touched.explain("formatted")
    scans = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PartitionFilters")]
    assert sum("0_0" in line for line in scans) == 2    # the tiles and the delivered files
