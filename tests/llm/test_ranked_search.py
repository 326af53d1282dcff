"""Ranked search against a score of every document in plain Python, on texts made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from cohortlens.llm import ranked_search as rs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, queries, k=10):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(1 for _, c in counted if c)
    n_uses = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    items = {}
    for i, t in queries:
        items.setdefault(i, set()).update(terms(t))
    out = []
    for item, own in items.items():
        scored = []
        for i, c in counted:
            m = 10 + 90 * c.total() * n_docs // n_uses
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in own if c[t])
            if score:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def made_up(seed=4):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["Ärger", "naïve", "日本", "USA", "x1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i * 3, ", ".join(rng.choices(words, weights, k=rng.choice((1, 8, 60, 400))))) for i in range(700)]
    docs += [(5000 + i, docs[9][1]) for i in range(40)] + [(9000, None), (9001, ""), (9002, "?! -"), (9003, "w0 " * 50000)]
    docs += [(None, docs[10][1]), (None, docs[10][1]), (docs[11][0], docs[11][1])]
    rng.shuffle(docs)
    queries = [(i, " ".join(rng.choices(words, k=12))) for i in range(20)]
    queries += [(30, docs[5][1]), (31, None), (32, ""), (33, "absent"), (2, "USA usa"), (None, "w3 w250"), (34, "w0")]
    return docs, queries


def search(spark, docs, queries, **kwargs):
    found = rs.rank_documents(spark.createDataFrame(docs, "doc_id long, text string, score int").repartition(3),
                              spark.createDataFrame(queries, "item_id long, text string"), **kwargs)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("block, query_bytes", [(1 << 20, 1 << 22), (2000, 600)])
def test_ranks_match_brute_force(spark, monkeypatch, block, query_bytes):
    docs, queries = made_up()
    monkeypatch.setattr(rs, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(rs, "BLOCK_OCCURRENCES", block)
    assert search(spark, [(*d, 0) for d in docs], queries) == brute_force(docs, queries)


def test_new_accumulators_stop_without_changing_the_result():
    import numpy as np

    # Term 0 is rare and weighs much; no document with term 1 alone can catch up.
    doc, score = np.array([0, 1, 0, 1, 2, 3]), np.array([900, 800, 5, 6, 7, 8])
    bounds, best = np.array([0, 2, 6]), np.array([900, 8])
    found, total = rs.best_in_block(np.array([0, 1]), bounds, 4, doc, score, best, k=2, least=1)
    assert found.tolist() == [0, 1] and total.tolist() == [905, 806]
    found, total = rs.best_in_block(np.array([0, 1]), bounds, 4, doc, score, best, k=3, least=1)
    assert found.tolist() == [0, 1, 3]


def test_empty_tables(spark):
    assert search(spark, [(1, "a b", 0)], []) == []
    assert search(spark, [], [(1, "a b")]) == []
    assert search(spark, [(1, None, 0)], [(1, "a b")]) == []
