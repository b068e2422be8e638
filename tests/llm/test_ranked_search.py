"""Ranked search against scoring every document for every query, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from storewise.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def score_all(docs, items, top):
    """(item, rank, document, score) by the definition of the score."""
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    documents = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in df.items()}
    found = []
    for item, text in items:
        scores = []
        for doc_id, c in counts:
            if doc_id is None:
                continue
            m = 50 + (50 * sum(c.values()) * documents) // max(total, 1)
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(_terms(text)) if t in c)
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


def _documents(rng: random.Random, n: int) -> list[tuple]:
    words = [f"{c}{i}" for c in "aBü" for i in range(60)]
    common = [w for i, w in enumerate(words) for _ in range(400 // (i + 1) + 1)]
    return [(i, rng.choice(" ,_\n").join(rng.choice(common) for _ in range(int(rng.paretovariate(0.9)) + 2))[:40_000]) for i in range(n)]


def test_ranks_and_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUCKET", 64)
    rng = random.Random(4)
    docs = _documents(rng, 1500)
    docs += [(5000 + i, docs[7][1]) for i in range(40)]  # ties
    docs += [(None, "a1 a2"), (6000, None), (6001, ""), (6002, "- _"), (6003, "a1 a2"), (6003, "a1 a2")]
    items = [(f"q{i}", t[:300]) for i, t in _documents(rng, 25)] + [("none", None), ("empty", ""), ("strange", "zzz"), ("one", "Ü3")]
    given = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    queries = spark.createDataFrame(items + items[:3], "item_id string, text string")
    expected = score_all(docs, items, 10)
    assert len(expected) > 200
    for block_bytes in (ranked_search.BLOCK_BYTES, 700):
        found = ranked_search.rank_documents(given, queries, 10, block_bytes)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect())) == expected


def test_empty_tables_give_no_ranks(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([("q", "a b")], "item_id string, text string")
    assert ranked_search.rank_documents(none, queries).collect() == []
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert ranked_search.rank_documents(docs, queries.limit(0)).collect() == []
