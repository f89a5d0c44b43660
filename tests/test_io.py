"""Sources and sinks: exact CSV round trips, float ids, atomic publishing, catalog."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from formwatch.plans import batch
from formwatch.schemas import PLAYER_RAW, RAW_SCHEMAS
from formwatch.sources import tables as store
from formwatch.sources.csv import read_csv, read_csv_by_header, write_csv
from formwatch.sources.raw import read_raw
from pyspark.sql.types import LongType, StructField, StructType

# Made-up names for the test, chosen to break naive CSV handling.
AWKWARD = ["", " padded ", "tab\there", 'quote " inside', "comma, inside", "line\nbreak",
           "Ünïcödé", None, "\\N-looking", "trailing\t"]


def fresh(name):
    return tempfile.mkdtemp(prefix=f"formwatch-{name}-")


def test_csv_round_trip_keeps_text_exactly(spark):
    rows = [(i, i + 100, text, i, dt.datetime(2000, 1, 1 + i), 180.5 + i, None)
            for i, text in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, PLAYER_RAW)
    staging = fresh("csv")
    batch.stage_tables({"players": df.limit(3)}, staging)
    batch.stage_tables({"players": df}, staging)
    back = store.read_published(spark, staging, "players", "csv", PLAYER_RAW)
    assert back.count() == len(rows)
    assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0


def test_raw_tables_round_trip(spark, odd):
    for name in ["player_raw", "match_raw"]:
        df = read_raw(spark, odd, name)
        path = fresh("stage") + f"/{name}"
        write_csv(df, path)
        back = read_csv(spark, path, RAW_SCHEMAS[name])
        assert back.count() == df.count()
        assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0


def test_float_ids_are_whole_numbers_and_bad_ones_fail(spark):
    path = fresh("float-ids")
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write("slot,id\n7.0,1\n,2\n12345678.0,3\n")
    schema = StructType([StructField("id", LongType()), StructField("slot", LongType())])
    got = read_csv_by_header(spark, path, schema, float_ids=["slot"], null_value="")
    assert sorted((r.id, r.slot) for r in got.collect()) == [(1, 7), (2, None), (3, 12345678)]
    bad = fresh("bad-ids")
    with open(os.path.join(bad, "part.csv"), "w") as f:
        f.write("slot,id\n7.5,1\n")
    with pytest.raises(PySparkException):
        read_csv_by_header(spark, bad, schema, float_ids=["slot"], null_value="").collect()


def test_publish_is_atomic_per_version(spark):
    root = fresh("publish")
    df = spark.range(10).withColumn("v", F.col("id") * 2)
    written = store.publish(df, root, "t")
    assert [(w.format, w.rows) for w in written] == [("parquet", 10), ("csv", 10)]
    assert all(w.bytes > 0 for w in written)
    first = store.current_path(spark, root, "t")
    store.write_version(df.limit(3), root, "t", "parquet")
    assert store.current_path(spark, root, "t") == first
    assert store.read_published(spark, root, "t").count() == 10
    store.publish(df.where("id < 4"), root, "t")
    assert store.read_published(spark, root, "t").count() == 4


def test_register_replaces_and_rejects_missing(spark):
    root = fresh("register")
    a = store.replace_table(spark.range(5), root, "formwatch_test_t")
    assert a.count() == 5
    assert store.replace_table(spark.range(7), root, "formwatch_test_t").count() == 7
    assert spark.table("formwatch_test_t").count() == 7
    with pytest.raises(PySparkException):
        store.register(spark, "formwatch_test_t", root + "/missing")
    assert spark.table("formwatch_test_t").count() == 7


def test_inventory_counts_registered_raw_tables(spark, odd):
    got = {r.table_name: r.rows for r in batch.table_inventory(spark, odd, "odd_raw").collect()}
    assert set(got) == set(RAW_SCHEMAS)
    assert got["match_raw"] == read_raw(spark, odd, "match_raw").count()


def test_rebuild_publishes_equal_counts_and_reruns_cleanly(spark, sf0001):
    root = fresh("rebuild")
    first = {r.table_name: r.rows for r in batch.rebuild_all_tables(spark, sf0001, root).collect()}
    again = {r.table_name: r.rows for r in batch.rebuild_all_tables(spark, sf0001, root).collect()}
    assert first == again
    assert first["performance"] == first["player_match_stats"]
    for name in batch.PUBLISHED_ORDER:
        assert store.read_published(spark, root, name).count() == first[name]


def test_export_audit_counts_both_formats(spark, sf0001):
    audit = {(r.table_name, r.format): (r.rows, r.bytes)
             for r in batch.export_audit(spark, sf0001).collect()}
    assert set(audit) == {(t, f) for t in batch.PUBLISHED_ORDER for f in ("parquet", "csv")}
    for table in batch.PUBLISHED_ORDER:
        assert audit[(table, "parquet")][0] == audit[(table, "csv")][0] > 0
        assert audit[(table, "parquet")][1] > 0 and audit[(table, "csv")][1] > 0
    assert audit[("performance", "parquet")][0] == audit[("player_match_stats", "parquet")][0]
    assert audit[("players", "csv")][0] == read_raw(spark, sf0001, "player_raw").count()


def test_whole_numbers_beyond_double_precision(spark):
    from pyspark.sql import functions as F

    from formwatch.sources.csv import whole_number
    rows = spark.createDataFrame([("9007199254740993",), ("9007199254740993.0",), ("7.0",), ("1e3",), (None,)], "t string")
    read = [r[0] for r in rows.select(whole_number(F.col("t"), "t")).collect()]
    assert read == [9007199254740993, 9007199254740993, 7, 1000, None]


def test_partitioned_read_takes_bounds_by_position():
    from types import SimpleNamespace

    from formwatch.sources.jdbc import read_partitioned
    calls = []

    def jdbc(url, table, **options):
        calls.append(options)
        return SimpleNamespace(first=lambda: (3, 90))
    spark = SimpleNamespace(read=SimpleNamespace(jdbc=jdbc))
    read_partitioned(spark, "url", "t", "id", 4)
    assert (calls[1]["lowerBound"], calls[1]["upperBound"]) == (3, 90)


def test_csv_keeps_texts_that_look_like_the_null_marker(spark, tmp_path):
    texts = ["\\N", "\\\\N", "\\N\n", "N", "\\", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    write_csv(df, str(tmp_path / "texts"))
    for back in (read_csv(spark, str(tmp_path / "texts"), df.schema),
                 read_csv_by_header(spark, str(tmp_path / "texts"), df.schema)):
        assert [r["text"] for r in back.orderBy("id").collect()] == texts


def test_large_csv_is_written_as_several_files(spark, tmp_path):
    """Each file is read by one task, so it must not grow with the table."""
    path = tmp_path / "numbers"
    write_csv(spark.range(0, 1_100_000, 1, 1), str(path))
    assert len(list(path.glob("part-*"))) == 3
    assert read_csv(spark, str(path), spark.range(1).schema).distinct().count() == 1_100_000
