"""Fingerprints against sets of word runs made in Python, on texts made up here."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import fingerprints as fp


def runs(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def contained(a, b):
    return len(a & b) / min(len(a), len(b)) if a and b else float(a == b)


def made_up_texts():
    rng = random.Random(2)
    words = [f"word{i}" for i in range(400)] + ["Äpfel", "İs", "\U0001F600"]
    texts = [" ".join(rng.choices(words, k=k)) for k in (3, 5, 40, 300, 2000, 30000)]
    return texts + [texts[3], texts[4] + "\n" + texts[2], "", None, " \t ", "one", texts[3].upper()]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Ids with gaps, in no order, over several files.
    rows = [(7 * i * i % 1000, t, "other") for i, t in enumerate(made_up_texts(), 1)]
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(rows, "doc_id long, text string, prints string").repartition(5).write.parquet(
        f"{path}/documents.parquet")
    return path, {i: t or "" for i, t, _ in rows}


def test_whole_fingerprints_are_exact(spark):
    texts = made_up_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn(
        "p", fp.fingerprint(F.col("text"), scale=1))
    pairs = df.alias("a").join(df.alias("b")).select(
        "a.i", F.col("b.i").alias("j"), fp.likeness(F.col("a.p"), F.col("b.p")).alias("like"), F.size("a.p").alias("n"))
    for r in pairs.collect():
        assert r["n"] == len(runs(texts[r["i"]]))
        assert r["like"] == pytest.approx(contained(runs(texts[r["i"]]), runs(texts[r["j"]])))


def test_a_short_text_is_found_in_a_long_one_and_in_a_union(spark):
    texts = made_up_texts()
    long, part = texts[5], " ".join(texts[5].split()[9000:11000])
    df = spark.createDataFrame([(long, part, texts[4])], "long string, part string, other string")
    p = {name: fp.fingerprint(F.col(name)) for name in df.columns}
    r = df.select(fp.likeness(p["long"], p["part"]), fp.likeness(p["long"], p["other"]),
                  fp.likeness(fp.merged(p["other"], p["part"]), p["part"]), F.size(p["long"])).first()
    assert r[0] == 1.0 and r[1] < 0.02 and r[2] == 1.0
    assert r[3] == pytest.approx(30000 / fp.SCALE, rel=0.1)


def test_every_document_meets_its_edited_text_and_the_next_one(spark, folder):
    path, texts = folder
    found = {r["doc_id"]: r for r in fp.fingerprinted_documents(spark, path).collect()}
    ids = sorted(texts)
    assert sorted(found) == ids
    for here, after in zip(ids, ids[1:] + ids[:1]):
        text, half = texts[here], len(texts[here]) // 2
        edited = text[:len(text) - half] + texts[after][:half]
        r = found[here]
        assert r["n_chars"] == len(text)
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert r["near_edited"] == pytest.approx(contained(runs(text), runs(edited)), abs=0.35)
        assert r["near_next"] == pytest.approx(contained(runs(text), runs(texts[after])), abs=0.35)
    prints = {}
    for i, r in found.items():
        assert prints.setdefault(texts[i], r["fingerprint"]) == r["fingerprint"]


def test_rows_without_an_id_or_with_a_shared_one(spark):
    rows = [(None, "x y"), (5, "a b"), (5, "c d"), (9, "e f"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r["id"]), r["head"], r["next_text"]) for r in fp.with_next_text(df).collect())
    assert found == [("5", "a ", "e f"), ("5", "c ", "e f"), ("9", "e ", "x y"), ("None", "", "c d"), ("None", "x ", "c d")]
    assert fp.with_next_text(df.limit(0)).count() == 0
    assert [r["next_text"] for r in fp.with_next_text(df.where("doc_id IS NULL")).collect()] == ["x y", "x y"]
