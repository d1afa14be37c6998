"""Documents that contain benchmark items, found with MinHash sketches and confirmed exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanitas.session import saved


def _words(text: Column) -> Column:
    """Lower-case words: runs of letters and digits."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.when(plain != "", F.split(plain, " ")).otherwise(F.array().cast("array<string>"))


def _shingles(words: Column, size: int, digest: bool) -> Column:
    """The distinct runs of ``size`` words, as text or as 64-bit digests. Fewer words are one shingle; none give none."""
    at = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))

    def shingle(i: Column) -> Column:
        parts = [F.get(words, i + k - 1) for k in range(size)]
        return F.xxhash64(*parts) if digest else F.concat_ws(" ", *parts)

    return F.when(F.size(words) > 0, F.array_distinct(F.transform(at, shingle))).otherwise(F.array().cast("array<bigint>" if digest else "array<string>"))


def find_contained_items(documents: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id", text: str = "text", words: int = 5, containment: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item, at least ``containment`` of whose shingles are in the document.

    An item's sketch is its smallest shingle hashes. If a share c of n shingles
    is in a document, at most (1 - c) n are missing, so of any (1 - c) n + 1
    hashes one is there: items are partitioned by size, and each size class
    keeps as many hashes as its largest member needs. No item is missed, however
    long the document. Candidates are then confirmed by comparing the shingles
    themselves, as text.

    Case and punctuation don't count. Items under ``words`` words match only
    documents that consist of the same words. Null and empty texts match
    nothing; repeated rows give one pair.

    Returns (key, item_key, containment), each pair once.
    """
    hashes = F.array_sort(_shingles(F.col("_words"), words, digest=True))
    n = F.size("_hashes")
    size_class = F.pow(F.lit(2.0), F.ceil(F.log2(n.cast("double"))))
    sketch_size = F.least(n, (F.floor(size_class * (1 - containment)) + 1).cast("int"))
    sketches = (
        items.select(F.col(item_key).alias("_item"), _words(F.col(text)).alias("_words"))
        .select("_item", hashes.alias("_hashes"))
        .where(n > 0)
        .select("_item", F.explode(F.slice("_hashes", 1, sketch_size)).alias("_hash"))
        .distinct()
    )
    in_documents = documents.select(F.col(key).alias("_doc"), _words(F.col(text)).alias("_words")).select("_doc", F.explode(_shingles(F.col("_words"), words, digest=True)).alias("_hash"))
    candidates = saved(in_documents.join(sketches, "_hash").select("_doc", "_item").distinct())

    shingles = _shingles(F.col("_words"), words, digest=False)
    whole = items.select(F.col(item_key).alias("_item"), _words(F.col(text)).alias("_words")).select("_item", shingles.alias("_wanted")).distinct()
    suspects = documents.select(F.col(key).alias("_doc"), F.col(text).alias("_text")).join(candidates, "_doc")
    pairs = suspects.select("_doc", "_item", _words(F.col("_text")).alias("_words")).select("_doc", "_item", shingles.alias("_there")).join(whole, "_item")
    share = F.size(F.array_intersect("_wanted", "_there")) / F.size("_wanted")
    return (
        pairs.select("_doc", "_item", share.alias("containment"))
        .where(F.col("containment") >= containment)
        .groupBy(F.col("_doc").alias(key), F.col("_item").alias(item_key))
        .agg(F.max("containment").alias("containment"))
    )


def drop_contaminated(documents: DataFrame, items: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep the documents that contain no benchmark item, columns as they are."""
    found = saved(find_contained_items(documents, items, key=key).select(key).distinct())
    return documents.join(found, key, "left_anti").select(*documents.columns)
