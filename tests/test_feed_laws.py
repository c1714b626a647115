"""Laws of the feed jobs: reruns change nothing, counts add up, batches merge
to the same table, narrowing keeps every value, streamed scores equal batch ones."""

import os
import tempfile

from pyspark.sql import functions as F

from wattgrid.plans import feed, predictions, profiles
from wattgrid.sources import tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_counts_and_rerun(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="wattgrid-ingest-")
    first = feed.ingest_readings(spark, odd_dir, target)
    assert first.written
    c = first.counts
    assert c["read"] == tables.readings(spark, odd_dir).count()
    assert c["valid"] + c["quarantined"] == c["read"]
    assert c["valid"] - c["repeats_dropped"] == first.valid.count()
    assert first.quarantine.count() == c["quarantined"]
    again = feed.ingest_readings(spark, odd_dir, target)
    assert not again.written and again.path == first.path
    assert _same(first.valid, again.valid)
    days = {r.day for r in first.valid.select("day").distinct().collect()}
    assert all(d.year == 2016 for d in days)


def test_upsert_in_batches_equals_one_merge(spark, odd_dir):
    feed_rows = tables.readings(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="wattgrid-upsert-")
    parts = []
    for i, cond in enumerate([F.col("meter") <= 1, F.col("meter") > 1]):
        path = os.path.join(root, f"batch{i}.parquet")
        feed_rows.filter(cond).write.parquet(path)
        parts.append(spark.read.parquet(path))
    target = os.path.join(root, "current")
    feed.upsert_readings(spark, parts[1], target)
    merged = feed.upsert_readings(spark, parts[0], target)
    rerun = feed.upsert_readings(spark, parts[0], target)
    whole = feed.latest_readings(feed_rows)
    assert _same(merged, whole.select(*merged.columns))
    assert _same(rerun, merged)


def test_narrowed_tables_keep_values(spark, odd_dir):
    narrowed = profiles.narrowed_tables(spark, odd_dir)
    plan = {(r.table_name, r.column_name): r.new_type for r in profiles.narrow_numeric_types(spark, odd_dir).collect()}
    for name, df in narrowed.items():
        raw = tables.read_table(spark, odd_dir, name)
        for f in df.schema.fields:
            if (name, f.name) in plan:
                assert f.dataType.simpleString().upper() == plan[(name, f.name)]
        ints = [c for c, t in plan.items() if c[0] == name and t in ("TINYINT", "SMALLINT", "INT", "BIGINT")]
        cols = [c for _, c in ints]
        if cols:
            assert _same(df.select(*[F.col(c).cast("bigint") for c in cols]), raw.select(*[F.col(c).cast("bigint") for c in cols]))


def test_upsert_writes_few_files_per_day(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="wattgrid-layout-")
    table = feed.upsert_readings(spark, tables.readings(spark, odd_dir), target)
    files = table.inputFiles()
    days = {os.path.basename(os.path.dirname(f)) for f in files}
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(days) > tasks
    assert len(files) <= len(days) + tasks


def test_jobs_write_what_goes_with_their_result(spark, odd_dir):
    """The narrowed tables, and the forecast's row counts, stand beside the returned table."""
    types = profiles.narrow_numeric_types(spark, odd_dir)
    folder = os.path.dirname(os.path.dirname(types.inputFiles()[0]))
    for r in types.collect():
        written = spark.read.parquet(f"{folder}/{r.table_name}.parquet").schema[r.column_name].dataType
        assert written.simpleString().upper() == r.new_type
    made = predictions.seasonal_profile_forecast(spark, odd_dir)
    folder = os.path.dirname(os.path.dirname(made.inputFiles()[0]))
    n = tables.requests(spark, odd_dir).count()
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/row_counts").collect()] == [(n, n)]
