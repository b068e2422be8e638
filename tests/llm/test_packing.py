"""Packed sequences on small texts made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storewise.llm import packing

LENGTH = 64


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_token_ids_equal_those_of_the_plain_tokenizer(tokenizer):
    plain = Tokenizer.from_str(tokenizer)
    plain.encode_special_tokens = True
    encoder = packing.text_encoder(tokenizer)
    rng = random.Random(3)
    parts = [" ", "  ", "\n", " \n", "\n ", "\t", " ", "a", "It's", "we'll", "42", "ü", "日本", "!?", "...", ".", ",", "(b),", "²", "_", "<|endoftext|>", "\x1c", " ", "🙂"]
    texts = ["", " ", "   ", "a  b", "a   b", " a", "a ", "a \n", "a\n \n b", "x" * 3000]
    texts += [" " + "".join(rng.choice("aábßçñ日ж") for _ in range(rng.randrange(1, 12))) for _ in range(500)]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(3000)]
    for text in texts:
        assert encoder.encode_ordinary(text) == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_pieces_hold_every_token_once_and_fill_their_sequences(spark, tokenizer):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(["pet", "food", "ümlaut", "12", "\n"]) for _ in range(rng.randrange(90)))) for i in range(600)]
    rows += [(None, "no id"), (700, None), (701, ""), (702, "twice"), (702, "twice"), (2**60 + 1, "very long " * 9000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, piece string").repartition(7)
    found = packing.pack_texts(docs, tokenizer, LENGTH).collect()
    assert found[0].__fields__ == ["doc_id", "piece", "start", "length", "tokens", "sequence_id", "offset"]

    sequences = defaultdict(list)
    texts = defaultdict(list)
    for r in found:
        assert r.length == len(r.tokens) // 4 <= LENGTH
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append(r)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= LENGTH
    plain = Tokenizer.from_str(tokenizer)
    for doc_id, text in rows:
        ids = _ids(plain, text)
        pieces = sorted(texts[doc_id], key=lambda r: r.piece)
        if doc_id == 702:
            assert [(r.piece, r.start, r.length) for r in pieces] == [(0, 0, len(ids))] * 2
            continue
        assert [i for r in pieces for i in np.frombuffer(r.tokens, "<u4").tolist()] == ids
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert all(r.length == LENGTH for r in pieces[1:])
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
    assert len(sequences) <= 1.01 * sum(r.length for r in found) / LENGTH + 1


def test_an_empty_table_gives_no_sequences(spark, tokenizer):
    assert packing.pack_texts(spark.createDataFrame([], "doc_id long, text string"), tokenizer).collect() == []


def test_rounds_in_groups_lose_no_sequence(spark):
    rng = random.Random(2)
    filled = {i: rng.randrange(1, 90) for i in range(900)}
    bins = spark.createDataFrame(list(filled.items()), "bin long, filled long")
    merged = packing.merge_sequences(bins, 100, group=100).collect()
    assert sorted(r.bin for r in merged) == sorted(filled)
    into = defaultdict(list)
    for r in merged:
        into[r.sequence_id].append((r["shift"], filled[r.bin]))
    for parts in into.values():
        parts.sort()
        assert [s for s, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 100
    assert len(into) <= 1.05 * sum(filled.values()) / 100 + 1
    too_long_to_pair = spark.createDataFrame([(i, 60) for i in range(50)], "bin long, filled long")
    assert packing.merge_sequences(too_long_to_pair, 100).where(F.col("bin") == F.col("sequence_id")).count() == 50
