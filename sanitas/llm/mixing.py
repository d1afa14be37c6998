"""Document rates that bring a corpus to target domain weights, with soft domain membership."""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanitas.llm.ngrams import ngram_buckets
from sanitas.llm.toxicity import labelled_sample
from sanitas.session import saved

log = logging.getLogger(__name__)

GRAM, BITS = 3, 16


def fit_domains(labelled: DataFrame, domain: str, key: str = "doc_id", text: str = "text", max_rows: int = 5_000) -> tuple[list[str], np.ndarray, float]:
    """Learn domains from at most about ``max_rows`` labelled rows.

    A text's evidence for a domain is the mean log-likelihood of its character
    trigrams there. The mean is scaled by the least factor that fits the sample about
    as well as any, which keeps mixed and short texts soft. Rows with a null domain are ignored.

    Returns the domain names, their log-likelihood tables and the scale.
    """
    rows = labelled_sample(labelled.where(F.col(domain).isNotNull()), key, max_rows).select(F.col(domain).alias("d"), F.col(text).alias("t")).collect()
    names = sorted({r.d for r in rows})
    if not names:
        return [], np.empty((0, 2**BITS), np.float32), 1.0
    counts = np.stack([np.bincount(ngram_buckets(" ".join(r.t or "" for r in rows if r.d == d), GRAM, BITS), minlength=2**BITS) for d in names]) + 0.1
    table = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    truth = np.array([names.index(r.d) for r in rows])
    evidence = np.stack([_evidence(r.t, table) for r in rows])

    def loss(scale: float) -> float:
        return -float(np.log(_softmax(evidence * scale)[np.arange(len(truth)), truth] + 1e-9).mean())

    scales = [2.0**k for k in range(-2, 8)]
    best = min(map(loss, scales))
    return names, table, next(s for s in scales if loss(s) <= best + 0.02)


def _evidence(text: str | None, table: np.ndarray) -> np.ndarray:
    seen = np.bincount(ngram_buckets(text, GRAM, BITS), minlength=2**BITS)
    return table @ seen.astype(np.float32) / max(1, int(seen.sum()))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def domain_posteriors(text: Column, table: np.ndarray, scale: float) -> Column:
    """The probability of each domain given a text; an empty or null text has equal ones."""

    @F.pandas_udf("array<double>")
    def posteriors(texts: pd.Series) -> pd.Series:
        return pd.Series([_softmax(_evidence(t, table).astype(float) * scale) for t in texts])

    return posteriors(text)


def _tokens(text: str) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+"))


def _rate(posterior: Column, steps: list[list[float]]) -> Column:
    """A document's rate after the given gradient steps, each projected onto rates of 0 or more."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*[F.array(*map(F.lit, s)) for s in steps])
    size = len(steps[0])
    return F.aggregate(moves, F.lit(1.0), lambda r, s: F.greatest(F.lit(0.0), r - sum(posterior[k] * s[k] for k in range(size))))


def fit_rates(members: DataFrame, targets: np.ndarray, budget: float | None, tolerance: float = 1e-4, max_steps: int = 200) -> list[list[float]]:
    """Projected gradient steps of a least-squares fit of document rates.

    ``members`` has tokens and posterior. The expected tokens of domain d are the
    sum over documents of rate x tokens x posterior[d]; the fit brings them to
    ``targets`` (shares) of ``budget`` tokens. Gradients are scaled by a
    document's length and a domain's size, so a document's rate depends on its
    posterior alone and a few numbers per step describe all rates. Each step is
    one aggregate over ``members``. Without a budget, the total is 1 % over the least
    that cuts no domain, so that no document is lost.
    """
    size = len(targets)
    steps: list[list[float]] = []

    def totals() -> np.ndarray:
        weight = F.col("tokens") * _rate(F.col("posterior"), steps)
        return np.array([x or 0.0 for x in members.agg(*[F.sum(weight * F.col("posterior")[k]) for k in range(size)]).first()])

    start = now = totals()
    if not start.sum():
        return steps
    wanted = targets * (budget or 1.01 * float((start / np.maximum(targets, 1e-12))[targets > 0].max()))
    while len(steps) < max_steps and np.abs(now - wanted).max() > tolerance * wanted.sum():
        steps.append(((now - wanted) / np.maximum(start, 1e-9)).tolist())
        now = totals()
    off = float(np.abs(now - wanted).max() / wanted.sum())
    (log.warning if off > tolerance else log.info)("domain totals are within %.5f of the targets after %d steps", off, len(steps))
    return steps


def mix_to_targets(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], domain: str = "lang", key: str = "doc_id", text: str = "text", budget: float | None = None, max_rows: int = 5_000) -> DataFrame:
    """Give every document the rate at which it enters the training mixture.

    Domains are learnt from ``labelled`` and predicted for every document from
    its text alone, as probabilities. ``targets`` has each domain's share of the
    mixture's tokens; a learnt domain that it doesn't name gets none, and a
    named one that wasn't learnt is an error. Without any labelled rows nothing tells
    the domains apart: every document then enters once, with no posteriors.

    Adds tokens, posteriors (by domain name), rate, and copies: the rate rounded
    up or down by a hash of the key, so that totals hold on average. Columns
    of these names are replaced. Null and empty texts have no tokens, equal
    posteriors and a rate like any other. An empty table stays empty.
    """
    names, table, scale = fit_domains(labelled, domain, key, text, max_rows)
    if not names:
        log.warning("no labelled rows to learn domains from: the mixture stays as it is")
        plain = documents.withColumn("tokens", _tokens(text)).withColumn("posteriors", F.lit(None).cast("map<string,double>"))
        return plain.withColumn("rate", F.lit(1.0)).withColumn("copies", F.lit(1))
    if missing := set(targets) - set(names):
        raise ValueError(f"no labelled documents for the domains {sorted(missing)}")
    shares = np.array([targets.get(n, 0.0) for n in names])
    tokens = _tokens(text)
    posterior = domain_posteriors(F.col(text), table, scale)
    steps = fit_rates(saved(documents.select(tokens.alias("tokens"), posterior.alias("posterior"))), shares / shares.sum(), budget)
    luck = F.pmod(F.xxhash64(F.lit("copies"), F.col(key)), F.lit(1_000_000)) / 1_000_000
    return (
        documents.withColumn("tokens", tokens)
        .withColumn("posteriors", posterior)
        .withColumn("rate", _rate(F.col("posteriors"), steps))
        .withColumn("copies", F.floor(F.col("rate") + luck).cast("int"))
        .withColumn("posteriors", F.map_from_arrays(F.array(*map(F.lit, names)), F.col("posteriors")))
    )
