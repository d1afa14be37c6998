"""The operators of this package applied to whole tables, with production settings.

Each function takes a session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm.decontamination import find_contained_items
from sanitas.llm.filter_audit import audit_filters, judge_texts
from sanitas.llm.line_templates import drop_recurring_lines
from sanitas.llm.mixing import mix_to_targets
from sanitas.llm.packing import load_tokenizer, pack_documents
from sanitas.llm.page_text import extract_page_text
from sanitas.llm.passages import repeated_passages
from sanitas.llm.secret_scan import RULES, scan_versions
from sanitas.llm.simhash import near_duplicates
from sanitas.llm.toxicity import score_toxicity
from sanitas.llm.vector_links import link_similar_vectors
from sanitas.session import checkpoint_dir

#: Share of the training tokens that each language gets.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def language_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The reviewed documents with their language, to learn domains from."""
    reviewed = _table(spark, folder, "labels").select("doc_id").distinct()
    return _table(spark, folder, "documents").select("doc_id", "text", "lang").join(reviewed, "doc_id")


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mixture with the target language weights."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return mix_to_targets(documents, language_labels(spark, folder), LANGUAGE_TARGETS).drop("text")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_recurring_lines(_table(spark, folder, "documents"))


def passages_seen_before(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents repeat a passage of an earlier one, with offsets into the original text."""
    return repeated_passages(_table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of them.

    The ledger is new for each call, so the whole table is scanned.
    """
    found = scan_versions(_table(spark, folder, "documents"), f"{checkpoint_dir(spark)}/secret-ledger-{uuid.uuid4().hex}")
    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in RULES]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return find_contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return extract_page_text(_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score and decision for every document."""
    return score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest document of its near-duplicate group."""
    groups = near_duplicates(_table(spark, folder, "documents"), words=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def similar_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's number of near neighbours and the smallest vector of its group."""
    groups = link_similar_vectors(_table(spark, folder, "embeddings"))
    return groups.select("vec_id", "n_links", F.col("component").alias("component_id"), "kept")


def packed_sequences(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens, with a checksum of its tokens.

    ``vocabulary`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = load_tokenizer(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    packed = pack_documents(_table(spark, folder, "documents"), tokenizer)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order in which they could run."""
    return audit_filters(judge_texts(_table(spark, folder, "documents"), _table(spark, folder, "labels")))
