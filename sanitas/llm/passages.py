"""Passages that repeat across or within documents, found by hashing their sentences and lines."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from sanitas.session import saved

#: A unit of text: up to the end of its sentence or line.
_UNIT = re.compile(r"[^\s.!?][^\n.!?]*[.!?]*")
_WORD = re.compile(r"[^\W_]+")
#: A sentence is cut after a word whose checksum is the lowest among so many words on either side.
REACH = 4


def _cuts(words: list[str]) -> list[int]:
    """Where to cut a sentence into pieces of some ten words, as positions in ``words``.

    Cuts depend only on the words around them. So a passage inside two
    different sentences is cut alike in both, but for its first and last words.
    """
    codes = [crc32(w.encode("utf-8", "surrogatepass")) for w in words]
    low = 2**32 // 3  # higher ones are hardly ever the lowest of nine, and looking at them takes time
    inner = range(REACH, len(words) - REACH - 1)
    return [i + 1 for i in inner if codes[i] < low and codes[i] < min(codes[i - REACH : i]) and codes[i] <= min(codes[i + 1 : i + REACH + 1])]


def text_units(documents: DataFrame, key: str, text: str) -> DataFrame:
    """The sentences of every text, lines being split where they hold several and
    long sentences into pieces.

    Returns _key, place (from 0 in each text), start and end (in characters, end
    exclusive), words, and a digest of the unit without case, punctuation and
    spacing. Units without a word are left out.
    """
    schema = StructType([StructField("_key", documents.schema[key].dataType), *[StructField(n, IntegerType()) for n in ("place", "start", "end", "words")], StructField("digest", LongType())])

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        for batch in batches:
            for name, text in zip(batch["_key"], batch["_text"], strict=True):
                place = 0
                for unit in _UNIT.finditer(text or ""):
                    lower = unit[0].lower()
                    words = _WORD.findall(lower)
                    # Offsets of words are those of the text unless lower case has changed its length.
                    cuts = _cuts(words) if len(lower) == len(unit[0]) else []
                    starts = [m.start() for m in _WORD.finditer(lower)] if cuts else []
                    bounds = [unit.start(), *(unit.start() + starts[i] for i in cuts), unit.end()]
                    for k, (a, b) in enumerate(pairwise([0, *cuts, len(words)])):
                        if a < b:
                            digest = xxhash.xxh3_64_intdigest(" ".join(words[a:b]).encode("utf-8", "surrogatepass")) - 2**63
                            rows.append((name, place, bounds[k], bounds[k + 1], b - a, digest))
                            place += 1
                if len(rows) > 50_000:
                    yield pd.DataFrame(rows, columns=schema.names)
                    rows = []
        yield pd.DataFrame(rows, columns=schema.names)

    return documents.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInPandas(split, schema)


def repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 30) -> DataFrame:
    """Passages that an earlier document, or the same one further up, has already.

    Documents rank by ``key``. Each sentence, or piece of a long one, belongs to the first place in the
    first document that has it; every other occurrence repeats it, in that
    document too. Repeated sentences in a row form a passage, which counts from
    ``min_words`` words, so short common sentences are left alone.

    Returns (key, start, end, n_words, kept_in): offsets in characters of the
    original text, end exclusive, and the documents that keep the sentences. Null
    and empty texts have none. Rows with the same key count as one document.
    """
    units = saved(text_units(documents.where(F.col(key).isNotNull()), key, text))
    at = F.struct("_key", "place")
    # Written first, so that the join can split a very common sentence between tasks.
    owners = saved(units.groupBy("digest").agg(F.min(at).alias("_first"), F.max(at).alias("_last")).where("_first < _last").select("digest", "_first"))
    repeats = units.join(owners, "digest").where(at != F.col("_first")).withColumn("_owner", F.col("_first._key")).drop("digest", "_first").distinct()
    in_order = Window.partitionBy("_key").orderBy("place", "start", "end")
    runs = repeats.withColumn("_run", F.col("place") - F.row_number().over(in_order))
    return (
        runs.groupBy("_key", "_run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"), F.array_sort(F.collect_set("_owner")).alias("kept_in"))
        .where(F.col("n_words") >= min_words)
        .select(F.col("_key").alias(key), "start", "end", "n_words", "kept_in")
    )


def drop_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 30) -> DataFrame:
    """Cut repeated passages out of the texts.

    Adds kept_spans, the (start, end) in the original text of each piece that
    stays, in order; the new text is these pieces put together. Null texts stay
    null and have no spans.
    """
    cuts = repeated_passages(documents, key, text, min_words).groupBy(F.col(key).alias("_key")).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    # Packing each row keeps its columns apart from the helper columns, whatever their names.
    rows = documents.select(F.struct(*documents.columns).alias("_row"), F.col(key).alias("_id")).join(cuts, F.col("_id").eqNullSafe(F.col("_key")), "left")
    whole = F.col("_row")[text]
    cut = F.coalesce("_cuts", F.array().cast("array<struct<start:int,end:int>>"))
    starts = F.concat(F.array(F.lit(0)), F.transform(cut, lambda c: c["end"]))
    ends = F.concat(F.transform(cut, lambda c: c["start"]), F.array(F.length(whole)))
    spans = F.filter(F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))), lambda s: s["end"] > s["start"])
    pieces = F.transform("_spans", lambda s: F.substring(whole, s["start"] + 1, s["end"] - s["start"]))
    kept = F.when(whole.isNotNull(), F.array_join(pieces, ""))
    others = [c for c in documents.columns if c != "kept_spans"]
    return rows.withColumn("_spans", spans).select(*[(kept if c == text else F.col("_row")[c]).alias(c) for c in others], F.col("_spans").alias("kept_spans"))
