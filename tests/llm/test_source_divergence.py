"""Differences between sources against plain counting, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from storewise.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def compare_all(docs, least, top):
    """(lang, source, part, item, value, rank) by the definition of the shares."""
    groups, holding = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        words = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(words)
        holding[lang or ""].update(set(words))
    found = []
    for lang in holding:
        kept = sorted(t for t, n in holding[lang].items() if n >= least)
        sources = sorted(s for at, s in groups if at == lang)

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: shares(groups[lang, s]) for s in sources}
        common = shares(sum((groups[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(common[t] - own[s][t], t) for t in kept if groups[lang, s][t] and own[s][t] > common[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(values, 1)]
    return sorted(found)


def test_pairs_and_terms_match_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "SLICE", 40)
    monkeypatch.setattr(source_divergence, "COUNTED", 50)
    rng = random.Random(5)
    docs = []
    for i in range(900):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["web", "Ä", "news", "", None, "chat"])
        words = [rng.choice("abcdefgÜé") * rng.randrange(1, 12) + rng.choice(["", "Z", str(len(source or ""))]) for _ in range(rng.randrange(30))]
        docs.append((" ".join(words) if i % 50 else None, lang, source))
    docs += [("rare", "fi", "web"), ("words", "fi", "news"), (None, "sv", "alone"), ("", "en", "silent")]
    docs += docs[:5]
    given = spark.createDataFrame([(*d, "x") for d in docs], "text string, lang string, source string, term string")
    found = source_divergence.compare_sources(given.repartition(6), least_documents=10, top_terms=15)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    expected = compare_all(docs, 10, 15)
    assert {r[2] for r in expected} == {"pair", "term"}
    assert sorted(map(tuple, found.collect())) == expected


def test_large_counts_stay_exact():
    counts, total, terms = [0, 3, 10**14, 10**15 - 7], 10**15, 123_456
    expected = [1 + 10**9 * (c + 5) // (total + 5 * terms) for c in counts]
    assert source_divergence.share(np.array(counts), total, terms).tolist() == expected


def test_an_empty_table_has_no_sources(spark):
    none = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.compare_sources(none).collect() == []
