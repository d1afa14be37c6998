"""Packing is an exact round trip without padding. All texts are made up for the test."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sanitas.llm.packing import first_fit_decreasing, load_tokenizer, pack_documents


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_bins_are_the_first_that_fit():
    rnd = random.Random(1)
    sizes = np.array([rnd.randint(1, 64) for _ in range(500)])
    room, bins = [], []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = next((b for b, free in enumerate(room) if free >= sizes[i]), len(room))
        if at == len(room):
            room.append(64)
            bins.append([])
        room[at] -= sizes[i]
        bins[at].append(i)
    assert first_fit_decreasing(sizes, 64) == bins


def test_every_token_lies_in_one_full_sequence(spark, tokenizer):
    rnd = random.Random(2)
    texts = [" ".join(rnd.choice(["ação", "sea", "house", "1984", "\n", "😀"]) for _ in range(rnd.randint(0, 90))) for _ in range(300)]
    texts += [None, "", "x" * 20_000, " <|endoftext|> ", *["copy of a text"] * 50]
    rows = [(None if i == 5 else 2**60 + min(i, 290), t, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length string")
    got = pack_documents(documents, tokenizer, capacity=64, group_rows=50).collect()

    sequences = defaultdict(list)
    for r in got:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append(r)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in pieces])
        assert [r.offset for r in pieces] == [0, *ends[:-1]] and ends[-1] in (1, 2, 4, 8, 16, 32, 64)
    assert sum(sum(r.length for r in s) < 64 for s in sequences.values()) <= 6 * (len(texts) // 50 + 1)

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    wanted = [np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for _, t, _ in rows]
    whole = {key: b"".join(r.ids for r in sorted((r for r in got if r.doc_id == key), key=lambda r: r.start)) for key in {r[0] for r in rows[:290]}}
    assert all(whole[r[0]] == ids for r, ids in zip(rows[:290], wanted, strict=False))
    assert sum(r.length for r in got) * 4 == sum(map(len, wanted))
    assert pack_documents(documents.limit(0), tokenizer).count() == 0
