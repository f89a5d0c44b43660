"""Turn raw documents into training tokens, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formwatch.llm import byte_bpe, mixture, quality_rules, secret_scan, simhash
from formwatch.llm.batches import read_table
from formwatch.session import stored

STAGES = [
    ("quality rules", quality_rules.keep_good),
    ("near duplicates", simhash.keep_one_of_each),
    ("secrets", secret_scan.hide_secrets),
    ("source mix", mixture.in_training_order),
    ("tokens", byte_bpe.to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Every stage is written to the shared folder and read again, so a failure
    repeats one stage only. Sort the result by ``training_order`` to train on it.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
