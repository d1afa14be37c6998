"""Toxicity scores from a linear classifier over character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanitas.llm.ngrams import ngram_buckets

#: Characters in an n-gram, and the power of two of the buckets that they hash to.
SIZES = (4, 5)
BITS = 20
#: A document is toxic from this score on.
THRESHOLD = 0.3


def _buckets(text: str | None) -> np.ndarray:
    return np.concatenate([ngram_buckets(text, n, BITS) for n in SIZES])


@dataclass
class ToxicityModel:
    """``slot`` maps a bucket to its feature number (0: not a feature), ``weight`` a feature number to its weight."""

    slot: np.ndarray
    weight: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        found = np.unique(self.slot[_buckets(text)])
        return float(1 / (1 + np.exp(-np.clip(self.weight[found].sum() + self.bias, -30, 30))))


def labelled_sample(labelled: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows, or all if there are fewer, picked by a hash of
    ``key``: the same rows on every run, whatever the partitioning."""
    share = min(1.0, max_rows / max(1, labelled.count()))
    return labelled.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) < int(share * 1_000_000))


def fit_toxicity(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", max_rows: int = 10_000, min_docs: int = 4, rounds: int = 300) -> ToxicityModel:
    """Train on a bounded sample of labelled rows.

    A text's features are the distinct character n-grams in it. Each is scaled
    by its naive Bayes log-count ratio: how much likelier it is in toxic texts
    than in clean ones. A logistic regression then weighs the scaled features.
    N-grams seen in under ``min_docs`` texts, or about as often in either class,
    carry no signal and are left out.

    At most about ``max_rows`` rows reach the driver. Rows with a null label are
    ignored; a null text counts as empty. With one class only, or no rows, the
    model returns the share of toxic rows for every text (0 without rows).
    """
    rows = labelled_sample(labelled.where(F.col(label).isNotNull()), key, max_rows).select(F.col(text).alias("t"), F.col(label).cast("int").alias("y")).collect()
    y = np.array([r.y > 0 for r in rows], float)
    if not 0 < y.sum() < len(y):
        share = np.clip(y.mean() if len(y) else 0.0, 1e-9, 1 - 1e-9)
        return ToxicityModel(np.zeros(2**BITS, np.int32), np.zeros(1), float(np.log(share / (1 - share))))

    toxic, clean = np.zeros(2**BITS), np.zeros(2**BITS)
    for r, positive in zip(rows, y, strict=True):
        (toxic if positive else clean)[np.unique(_buckets(r.t))] += 1
    ratio = np.log((toxic + 0.5) / (y.sum() + 1)) - np.log((clean + 0.5) / (len(y) - y.sum() + 1))
    chosen = np.flatnonzero((toxic + clean >= min_docs) & (np.abs(ratio) >= 1))
    slot = np.zeros(2**BITS, np.int32)
    slot[chosen] = np.arange(1, len(chosen) + 1)
    ratio = np.concatenate([[0.0], ratio[chosen]])

    # The n-grams are taken anew rather than kept, which would need many times the texts' memory.
    found = [np.unique(slot[_buckets(r.t)]) for r in rows]
    feature, row = np.concatenate(found), np.repeat(np.arange(len(y)), [len(f) for f in found])
    value = ratio[feature]
    norm = np.bincount(row, value**2, len(y)).mean() + 1
    weight, bias, speed = np.zeros(len(ratio)), 0.0, np.zeros(len(ratio))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, value * weight[feature], len(y)) + bias, -30, 30)))
        slope = np.bincount(feature, value * (p - y)[row], len(ratio)) / len(y) + 1e-4 * weight
        speed = 0.9 * speed - (4 / norm) * slope
        weight, bias = weight + speed, bias - 0.5 * float((p - y).mean())
    return ToxicityModel(slot, weight * ratio, bias)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic; null and empty texts get one too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype(float)

    return score(text)


def score_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, max_rows: int = 10_000) -> DataFrame:
    """Score every document, having learnt from the labelled ones.

    Documents whose crc32(doc_id) mod 4 is 2 are held out: their labels are never
    read in training. Returns doc_id, held_out, score (0 to 1) and predicted
    (1 at ``threshold`` or more), one row per row of ``documents``.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    known = documents.where(~held_out).select("doc_id", "text").join(labels.where(~held_out).select("doc_id", "toxic"), "doc_id")
    score = toxicity_score(F.col("text"), fit_toxicity(known, max_rows=max_rows))
    return documents.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(documents: DataFrame, labels: DataFrame, labelled_documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep the documents that score below ``threshold``, with their columns as they are."""
    known = labelled_documents.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id")
    return documents.where(toxicity_score(F.col("text"), fit_toxicity(known)) < threshold)
