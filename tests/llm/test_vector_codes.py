"""Vector codes against brute force, on vectors made up here."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from cohortlens.llm import vector_codes as vc

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, parts=4, n_entries=256, rounds=4):
    """Codes and errors by id, and the codebooks, with Python's whole numbers."""
    vectors = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows}
    width = len(next(iter(vectors.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:n_entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        moved = []
        for p in range(parts):
            own = [[] for _ in books[p]]
            for v in cut.values():
                own[nearest(p, v[p])[1]].append(v[p])
            moved.append([[sum(c) // len(c) for c in zip(*o)] if o else books[p][k] for k, o in enumerate(own)])
        books = moved
    found = {i: [nearest(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_tree_finds_the_first_of_the_nearest():
    rng = np.random.default_rng(3)
    for spread in (2, 50, 1 << 26):
        entries = rng.integers(-spread, spread, (256, 5))
        entries[100:140] = entries[0]
        queries = np.concatenate((rng.integers(-spread, spread, (500, 5)), entries))
        apart = vc.squared_distances(queries, entries)
        found, squared = vc.EntryTree(entries).nearest(queries)
        assert (found == apart.argmin(axis=1)).all() and (squared == apart.min(axis=1)).all()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(i % 7, 1.0) for _ in range(8)]) for i in range(0, 900, 2)]
    rows += [(i, rows[3][1]) for i in range(1001, 1040)]
    odd = [(2001, None), (2002, [1.0] * 7 + [None]), (2003, [1.0] * 7 + [float("nan")]), (2004, [float("-inf")] * 8)]
    labelled = [(i, v, None if i % 5 == 0 else i % 3) for i, v in rows + odd]
    path = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(labelled, SCHEMA).repartition(3).write.parquet(f"{path}/embeddings.parquet")
    return path, rows


def test_codes_match_brute_force(spark, folder):
    path, rows = folder
    expected, books = brute_force(rows)
    found = vc.compressed_embeddings(spark, path).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == expected and len(found) == len(rows)
    label = {i: None if i % 5 == 0 else i % 3 for i in expected}
    for r in found:
        assert r["label_error"] == sum(e for i, (_, e) in expected.items() if label[i] == label[r["vec_id"]])
    flat = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r["codebooks_sha256"] for r in found} == {hashlib.sha256(flat.encode()).hexdigest()}


def test_odd_rows_have_no_code_and_other_columns_stay(spark):
    rows = [(1, [0.0, 1.0, 2.0, 3.0], 7), (None, [5.0, 5.0, 5.0, 5.0], 7), (1, [0.0, 1.0, 2.0, 3.0], 7),
            (3, [1.0, 2.0], 7), (4, None, 7), (5, [3e38, -3e38, 0.0, 0.0], 7), (6, [], 7)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, error int")
    books = vc.learn_codebooks(df, parts=2, n_entries=2)
    coded = vc.encode_vectors(df, books)
    assert coded.columns == ["vec_id", "embedding", "codes", "error"]
    found = [(r["vec_id"], r["codes"]) for r in coded.collect()]
    assert [c is None for _, c in found] == [False, False, False, True, True, False, True]
    assert books.entries.shape == (2, 2, 2) and found[0] == found[2]


def test_without_vectors_there_is_no_codebook(spark):
    df = spark.createDataFrame([(1, None, 2)], SCHEMA)
    for rows in (df, df.limit(0)):
        books = vc.learn_codebooks(rows)
        assert books.size == 0
        assert [r["codes"] for r in vc.encode_vectors(rows, books).collect()] == [None] * rows.count()
