"""Packing of tokenized documents into training sequences of one length."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sanitas.session import saved

#: How byte-level BPE vocabularies of the GPT-2 family split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Token that ends every document.
END = 0
#: Sequences made of several documents are numbered from here on.
MIXED = 1 << 62


def load_tokenizer(path: str, end_of_text: str = "<|endoftext|>") -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from a file of base64 tokens with their ranks.

    It gives the ids of the ``tokenizers`` library for the same vocabulary,
    several times faster. ``end_of_text`` has the id after the last rank.
    """
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={end_of_text: len(ranks)})


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """The items of each bin when every item, largest first, goes into the first bin with room for it.

    The bins are the leaves of a tournament tree, in which each node knows the
    most room that any bin below it has. The first fit is thus found in as many
    steps as the tree is deep.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins: list[list[int]] = [[] for _ in range(leaves)]
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node = 2 * node if room[2 * node] >= size else 2 * node + 1
        bins[node - leaves].append(item)
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return [b for b in bins if b]


def lay_out(sizes: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack items into sequences without any padding.

    First-fit decreasing leaves a little room in some sequences. The fullest ones,
    as many as the tokens can fill, are kept, and the items of the rest are cut
    to fill their room. What then remains is under one sequence. It gets sequences of its own
    whose lengths are powers of two, which need no padding.

    Returns (item, start in the item, length, sequence, offset in the sequence).
    """
    bins = first_fit_decreasing(sizes, capacity)
    used = [int(sizes[b].sum()) for b in bins]
    whole, rest = divmod(sum(used), capacity)
    ranked = sorted(range(len(bins)), key=lambda b: -used[b])
    pieces, slots = [], []
    for sequence, b in enumerate(ranked[:whole]):
        offset = 0
        for item in bins[b]:
            pieces.append((item, 0, int(sizes[item]), sequence, offset))
            offset += int(sizes[item])
        slots.append((sequence, offset, capacity - offset))
    powers = [1 << k for k in reversed(range(capacity.bit_length())) if rest >> k & 1]
    slots += [(whole + i, 0, size) for i, size in enumerate(powers)]

    free = iter(slots)
    sequence, offset, room = 0, 0, 0
    for item in (item for b in ranked[whole:] for item in bins[b]):
        start = 0
        while start < sizes[item]:
            while not room:
                sequence, offset, room = next(free)
            length = min(room, int(sizes[item]) - start)
            pieces.append((item, start, length, sequence, offset))
            start, offset, room = start + length, offset + length, room - length
    return pieces


def cut_tokens(texts: list[str], tokenizer: tiktoken.Encoding, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """The tokens of texts, each followed by ``END``, cut after every ``capacity`` tokens.

    Returns for every piece: the text's position, the tokens before it, the
    text's tokens, and its ids (little-endian 32-bit integers).
    """
    ids = [np.append(tokenizer.encode_to_numpy(text, allowed_special="all"), np.uint32(END)).astype("<u4") for text in texts]
    sizes = np.array([len(i) for i in ids])
    row = np.repeat(np.arange(len(ids)), -(-sizes // capacity))
    start = np.concatenate([np.arange(0, n, capacity) for n in sizes])
    # All pieces lie one after the other in one buffer, so only their bounds are needed.
    bounds = np.append((np.cumsum(sizes) - sizes)[row] + start, sizes.sum()) * 4
    pieces = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.concatenate(ids))])
    return row, start, sizes[row], pieces


def tokenize(documents: DataFrame, tokenizer: tiktoken.Encoding, key: str, text: str, capacity: int, rows: int = 256) -> DataFrame:
    """Every document's tokens as ``cut_tokens`` gives them, ``rows`` documents at a time: _key, start, doc_tokens, ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                keys, texts = batch.slice(at, rows).columns
                row, start, doc_tokens, ids = cut_tokens(texts.to_pylist(), tokenizer, capacity)
                yield pa.record_batch([keys.take(pa.array(row)), pa.array(start), pa.array(doc_tokens), ids], ["_key", "start", "doc_tokens", "ids"])

    plain = documents.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("_text"))
    return plain.mapInArrow(cut, StructType([plain.schema["_key"]]).add("start", "long").add("doc_tokens", "long").add("ids", "binary"))


def pack_documents(documents: DataFrame, tokenizer: tiktoken.Encoding, key: str = "doc_id", text: str = "text", capacity: int = 1024, group_rows: int = 4096) -> DataFrame:
    """Pack all documents into sequences of ``capacity`` tokens.

    A document is its tokens and ``END``; a null text counts as empty. Documents
    over ``capacity`` fill sequences of their own, and only their last pieces are
    packed, in random groups of about ``group_rows``, each on its own. Every
    sequence is full, but for a few in each group whose lengths are smaller
    powers of two. Few documents are cut; each token is in exactly one piece.

    Returns a row per piece: key, start (the document's tokens before it),
    length, ids (little-endian 32-bit integers), doc_tokens, sequence_id and
    offset (the sequence's tokens before it).
    """
    pieces = tokenize(documents, tokenizer, key, text, capacity).select("_key", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), "ids", "doc_tokens")
    tokens = saved(pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))
    shared = tokens.where(F.col("length") < capacity)
    groups = shared.count() // group_rows + 1

    def pack(group: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("sequence_id")
        item, start, length, sequence, offset = np.array(lay_out(rows["length"].to_numpy(), capacity), np.int64).T
        out = rows.take(item)
        ids = [piece[4 * a : 4 * (a + n)] for piece, a, n in zip(out["ids"].to_pylist(), start, length, strict=True)]
        placed = {
            "start": out["start"].to_numpy() + start,
            "length": length,
            "ids": pa.array(ids, pa.binary()),
            "sequence_id": MIXED + (group[0].as_py() << 32) + sequence,
            "offset": offset,
        }
        return pa.table({name: placed.get(name, out[name]) for name in out.column_names})

    packed = shared.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(groups))).applyInArrow(pack, tokens.schema)
    return tokens.where(F.col("length") == capacity).unionByName(packed).withColumnRenamed("_key", key)
