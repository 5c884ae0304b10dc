"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from turnstile.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "{} long, text string, score string, rank int"


def _terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _brute_force(docs, queries, k):
    counted = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in counted)
    n_terms = sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in queries:
        found = []
        for i, c in counted:
            m = 100 - 90 + (90 * sum(c.values()) * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * m)) for t in set(_terms(text)) if c[t])
            if score > 0:
                found.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def _search(spark, docs, queries, k=3):
    found = search.ranked_search(spark.createDataFrame([(i, t, "x", 1) for i, t in docs], SCHEMA.format("doc_id")),
                                 spark.createDataFrame([(i, t, "x", 1) for i, t in queries], SCHEMA.format("item_id")), k)
    return sorted(tuple(r) for r in found.collect())


def test_equals_brute_force(spark, monkeypatch):
    # Few coordinates make terms collide; small blocks of queries need several searches.
    monkeypatch.setattr(search, "QUERY_BLOCK", 7)
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(3000)] + ["Ä1", "ä1", "x_y", "É"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 90)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "?! --"), (403, "w1 " * 50_000), (404, docs[0][1]), (405, docs[0][1])]
    queries = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(30)]
    queries += [(30, None), (31, "nowhere"), (32, docs[0][1])]
    assert _search(spark, docs, queries) == _brute_force(docs, queries, 3)


def test_repeated_and_missing_rows(spark):
    docs = [(1, "red fox"), (2, "blue fox"), (2, "blue fox"), (None, "red red red"), (3, "green frog")]
    found = _search(spark, docs, [(7, "red"), (7, "blue")], k=10)
    assert [(r[0], r[2]) for r in sorted(found)] == [(7, 1), (7, 2), (7, 2)]
    assert _search(spark, docs, []) == [] and _search(spark, [], [(1, "red")]) == []
