"""Spelling variants: words that differ from a commoner word by a single edit."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanitas.session import saved

LETTERS = "[A-Za-zÀ-ÿ]+"
#: Words, and code points, that one block of a comparison holds at most.
BLOCK_WORDS, BLOCK_CODES = 1024, 1 << 20


def count_words(documents: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """How often each word occurs in all texts together: (word, n).

    Words are runs of Latin letters with A-Z in lower case. Shorter and rarer
    ones than asked for are left out; a null text has none.
    """
    runs = documents.select(F.explode_outer(F.regexp_extract_all(F.col(text), F.lit(f"({LETTERS})"))).alias("run"))
    # Letters change their case after the first count, once for each spelling.
    spelt = runs.where(F.length("run") >= min_length).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    words = spelt.groupBy(F.translate("run", ascii_uppercase, ascii_lowercase).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= min_count)


def _common(codes: np.ndarray) -> np.ndarray:
    """How many leading columns each two rows have in common."""
    same = np.ones((len(codes), len(codes)), bool)
    length = np.zeros(same.shape, np.min_scalar_type(codes.shape[1]))
    for column in codes.T:
        same &= column[:, None] == column[None]
        length += same
    return length


def single_edits(words: list[str], blocks: list[int], longest: int, at_end: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each word, how many of the others are one edit away, and the first of these (0 if none).

    The words fill matrices of code points, padded to ``longest``: one aligned at
    their starts, one at their ends. Two words are one edit apart if their common
    prefix and common suffix together reach ``longest`` - 1. Only pairs in which a word has that
    length count, and only pairs of different ``blocks`` if there are two.

    All words agree in a half of ``longest`` // 2 letters, their last ones if
    ``at_end``, else their first ones, so only the rest is compared. With ``at_end``, pairs that
    also agree in their first half are left out.
    """
    codes = np.array(words, f"U{longest}").view(np.uint32).reshape(len(words), longest)
    codes = codes.astype(np.min_scalar_type(codes.max()))
    full, half = codes[:, -1] != 0, longest // 2
    ends = np.where(full[:, None], codes, np.roll(codes, 1, axis=1))
    codes, ends = (codes[:, : longest - half], ends[:, : longest - half]) if at_end else (codes[:, half:], ends[:, half:])
    prefix, suffix = _common(codes), _common(ends[:, ::-1])
    near = (prefix.astype(np.int64) + suffix >= longest - half - 1) & (full[:, None] | full[None])
    np.fill_diagonal(near, False)
    if at_end:
        near &= prefix < half
    block = np.asarray(blocks)
    if block.min() != block.max():
        near &= block[:, None] != block[None]
    return near.sum(axis=1), near.argmax(axis=1)


def near_words(words: DataFrame) -> DataFrame:
    """The words one edit away from each word of (word, n): how many, and the commonest.

    A word and a longer or equally long one of m letters that are one edit apart share their
    first or their last m // 2 letters. So words meet in cells of equal
    halves, and each cell is compared densely, cut into blocks where it is
    large. Every pair is seen in one cell only.

    Returns (word, n_near, best), best having n and word; words without any are left out.
    """
    length = F.length("word")

    def half(longest: Column, at_end: bool) -> Column:
        start = length - F.floor(longest / 2) + 1 if at_end else F.lit(1)
        letters = F.substring(F.col("word"), start.cast("int"), F.floor(longest / 2).cast("int"))
        return F.struct(longest.alias("longest"), F.lit(at_end).alias("at_end"), letters.alias("letters"))

    cells = F.array(*[half(length + more, at_end) for more in (0, 1) for at_end in (False, True)])
    keyed = words.select("word", "n", F.explode(cells).alias("cell"))
    fits = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.lit(BLOCK_CODES) / F.col("cell.longest"))))
    sizes = keyed.groupBy("cell").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("cell", F.ceil(F.col("size") / fits).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j"))))
    # The commonest word comes first, equally common ones in the order of their letters.
    member = F.struct((-F.col("n")).alias("rank"), "word", own.alias("block"))
    # Comparing takes far longer than reading: a set number of partitions keeps small ones from being merged.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = keyed.join(sizes, "cell").select("cell", pair.alias("pair"), member.alias("member")).repartition(tasks, "cell", "pair")
    tiles = members.groupBy("cell", "pair").agg(F.sort_array(F.collect_list("member")).alias("members"))

    @F.pandas_udf("array<struct<near:long,first:long>>")
    def compare(words: pd.Series, blocks: pd.Series, longest: pd.Series, at_end: pd.Series) -> pd.Series:
        found = (single_edits(*tile) for tile in zip(words, blocks, longest, at_end, strict=True))
        return pd.Series([[{"near": a, "first": b} for a, b in zip(near.tolist(), first.tolist(), strict=True)] for near, first in found])

    # A pair of two blocks that holds words of one only has been compared within that block.
    crossed = F.expr("pair.i = pair.j or array_min(members.block) < array_max(members.block)")
    compared = tiles.where((F.size("members") > 1) & crossed).select("members", compare("members.word", "members.block", "cell.longest", "cell.at_end").alias("found"))
    hits = compared.select("members", F.posexplode("found").alias("at", "hit")).where("hit.near > 0")
    best = F.get("members", F.col("hit.first"))
    return (
        hits.select(F.get("members", F.col("at"))["word"].alias("word"), "hit.near", F.struct(best["rank"], best["word"]).alias("best"))
        .groupBy("word")
        .agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
        .select("word", "n_near", F.struct((-F.col("best.rank")).alias("n"), F.col("best.word").alias("word")).alias("best"))
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last word of each chain of forms: (word, root) from (word, form). Each
    round doubles the steps taken. Chains never close, as every form is commoner than its word."""
    links = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = saved(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.drop("moved")


def group_variants(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Give each word of (word, n) its usual form and the root that its forms lead to.

    A word's form is the commonest word one edit away (of equally common ones the
    smallest), if it is at least ``ratio`` times as common as the word itself.

    Returns word, form (null if none), root (the word itself if none), n, n_near
    (how many words are one edit away) and form_n.
    """
    words = saved(words.select("word", "n"))
    near = words.join(near_words(words), "word", "left")
    usual = F.col("best.n") >= ratio * F.col("n")
    formed = saved(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.word")).alias("form"), F.when(usual, F.col("best.n")).alias("form_n")))
    roots = follow_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
