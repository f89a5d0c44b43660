"""Streaming jobs end where the batch jobs end, also across a stop and restart."""

import tempfile

from pyspark.sql import functions as F

from formwatch.plans import tables
from formwatch.sources.raw import read_all_raw
from formwatch.streaming import changelog, jobs


def land_in_two(df, landing):
    """Two deliveries split at the median load time; late and repeated rows included."""
    cut = df.select(F.percentile_approx("loaded_at", 0.5)).first()[0]
    df.where(F.col("loaded_at") < F.lit(cut)).write.parquet(f"{landing}/delivery=0")
    return lambda: df.where(F.col("loaded_at") >= F.lit(cut)).write.parquet(f"{landing}/delivery=1")


def same_rows(a, b):
    """Equal as multisets; compared on collected rows (the inputs are small)."""
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    assert sorted(a.collect(), key=key) == sorted(b.collect(), key=key)


def test_match_and_performance_streams_resume_to_batch_result(spark, odd):
    base = tempfile.mkdtemp(prefix="formwatch-stream-")
    raw = read_all_raw(spark, odd)
    landing = f"{base}/landing"
    rest = land_in_two(raw["match_raw"], landing)
    jobs.stream_matches(spark, landing, f"{base}/m", f"{base}/m_ckpt")
    jobs.stream_performance(spark, landing, raw["player_attributes_raw"], raw["player_raw"],
                            f"{base}/p", f"{base}/p_ckpt")
    rest()
    matches = jobs.stream_matches(spark, landing, f"{base}/m", f"{base}/m_ckpt")
    perf = jobs.stream_performance(spark, landing, raw["player_attributes_raw"],
                                   raw["player_raw"], f"{base}/p", f"{base}/p_ckpt")
    built = tables.build_all(raw)
    same_rows(matches, tables.matches_table(raw["match_raw"]))
    same_rows(perf.select(*built["performance"].columns), built["performance"])


def test_a_batch_reads_the_folders_of_its_players(spark, tmp_path):
    root = str(tmp_path / "log")
    first = spark.range(1000).withColumnRenamed("id", "player_id")
    changelog.write_batch(first, 0, root, "player_id", 16)
    changelog.write_batch(first.where("player_id < 0"), 1, root, "player_id", 16)      # an attempt that failed
    written = changelog.write_batch(first.where("player_id = 7"), 1, root, "player_id", 16)
    slots = changelog.slots_in(spark, written)
    assert len(slots) == 1
    log = changelog.read_log(spark, root, slots)
    read = {f for f in log.inputFiles()}
    assert read and all(f"slot={slots[0]}/" in f for f in read)
    assert {(r["player_id"], r["batch"]) for r in log.where("player_id = 7").collect()} == {(7, 0), (7, 1)}
    assert changelog.read_log(spark, root).count() == 1001
