"""The training corpus, made from the documents table in five stages.

Each stage works on all that the one before it kept. Stage results are written
as Parquet and read again, so a lost executor never repeats a finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sanitas.llm.decontamination import drop_contaminated
from sanitas.llm.line_templates import drop_recurring_lines
from sanitas.llm.mixing import mix_to_targets
from sanitas.llm.queries import LANGUAGE_TARGETS, language_labels
from sanitas.llm.simhash import keep_one_per_group
from sanitas.llm.toxicity import drop_toxic
from sanitas.session import checkpoint_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the reviewed ones finds toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), spark.read.parquet(f"{sf_dir}/documents.parquet"))


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines whose template recurs across documents; every document stays."""
    return drop_recurring_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_group(docs, words=4, radius=4)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Weight the documents to the target language mixture. Each row says in
    ``copies`` how often its document enters; documents that don't enter are dropped."""
    return mix_to_targets(docs, language_labels(spark, sf_dir), LANGUAGE_TARGETS).where("copies > 0")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return what is left, with its mixture rates."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
