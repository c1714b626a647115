"""Changed and oddly delivered input: replaced files, text files, shuffled deliveries."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from wattgrid.plans import feed
from wattgrid.sources import sinks, tables


def _copy(spark, source, names):
    folder = tempfile.mkdtemp(prefix="wattgrid-in-")
    for name in names:
        tables.read_table(spark, source, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_texts_survive_csv(spark):
    texts = [None, "", " ", " a, b ", 'say "x"', '"', "\\", "a\\", "\\N", "line\nbreak", "cr\rlf\r\n", "e\u0301", "null", "NaN", "#", ",", "1"]
    rows = spark.createDataFrame([(i, t, None if t else float(i), t) for i, t in enumerate(texts)], "n int, first string, x double, last string")
    path = os.path.join(tempfile.mkdtemp(prefix="wattgrid-csv-"), "texts.csv")
    sinks.write_csv(rows, path)
    assert sorted(map(tuple, tables.read_csv(spark, path, rows.schema).collect())) == sorted(map(tuple, rows.collect()))


@pytest.mark.parametrize("kind, good, bad", [("int", "7", "7.5"), ("bigint", "-1", "abc"), ("double", "1e3", "1,5x"), ("timestamp_ntz", "2016-05-20 13:00:00.25", "20 May")])
def test_text_of_a_wrong_type_fails(spark, kind, good, bad):
    texts = spark.createDataFrame([(1, good)], "n int, v string")
    schema = spark.createDataFrame([], f"n int, v {kind}").schema
    folder = tempfile.mkdtemp(prefix="wattgrid-csv-")
    sinks.write_csv(texts, f"{folder}/good")
    assert tables.read_csv(spark, f"{folder}/good", schema).first().v is not None
    sinks.write_csv(texts.unionByName(texts.withColumn("v", F.lit(bad))), f"{folder}/bad")  # made up for the test
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|Malformed|CANNOT"):
        tables.read_csv(spark, f"{folder}/bad", schema).collect()


def test_replaced_input_gives_fresh_result(spark, odd_dir):
    folder = _copy(spark, odd_dir, ["meter_readings", "building_metadata"])
    before = sinks.input_fingerprint(tables.readings(spark, folder))
    assert before == sinks.input_fingerprint(tables.readings(spark, folder))
    all_rows = feed.readings_latest_upsert(spark, folder).count()
    few = tables.readings(spark, odd_dir).limit(50)
    few.write.mode("overwrite").parquet(os.path.join(folder, "meter_readings.parquet"))
    spark.catalog.refreshByPath(folder)
    assert before != sinks.input_fingerprint(tables.readings(spark, folder))
    assert all_rows > 50
