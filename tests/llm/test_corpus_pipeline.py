"""Stages of the corpus pipeline on small documents made up here."""

from __future__ import annotations

import corpus_pipeline as pipeline


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")


def article(name: str, words: int = 60) -> str:
    return "\n".join(" ".join(f"{name}{line}x{i}" for i in range(words // 3)) for line in range(3))


def test_one_copy_of_a_much_copied_article_survives(spark):
    near = [article("b").replace("b1x7", f"changed{n}") for n in range(12)]
    texts = [article("a")] * 12 + near + [f"{article(f'c{n}y')}\nAll rights reserved" for n in range(12)]
    docs = documents(spark, enumerate(texts))
    shorter = pipeline.drop_shared_lines(spark, docs, "").localCheckpoint()
    found = {r["doc_id"]: r["text"] for r in shorter.collect()}
    assert found == {i: t.removesuffix("\nAll rights reserved") for i, t in enumerate(texts)}
    left = [r["doc_id"] // 12 for r in pipeline.keep_one_of_each_group(spark, shorter, "").collect()]
    assert sorted(left) == [0, 1] + [2] * 12


def test_copies_that_agree_in_four_fifths_are_one_group(spark):
    words = [f"w{i}" for i in range(304)]
    changed = [f"new{i}" if i in range(10, 300, 50) else w for i, w in enumerate(words)]
    # Of 300 shingles each, 270 are shared: 270 / 330 = 0.82.
    docs = documents(spark, [(1, " ".join(words)), (2, " ".join(changed))])
    assert [r["doc_id"] for r in pipeline.keep_one_of_each_group(spark, docs, "").collect()] in ([1], [2])


def test_documents_without_an_id_or_with_a_shared_one_stay(spark):
    texts = [(None, article("a")), (None, article("b")), (7, article("c")), (7, article("d")), (7, article("d")), (8, article("a"))]
    left = pipeline.keep_one_of_each_group(spark, documents(spark, texts), "").collect()
    assert sorted(r["text"] for r in left) == [article(name) for name in "abcd"]


def test_quality_rules_drop_short_and_repetitive_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    texts = [(1, article("a")), (2, "too short"), (3, "again and again " * 40), (None, article("b")), (4, None)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in texts],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = pipeline.keep_good_documents(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == [article("a"), article("b")]


def test_only_leaked_documents_go_whatever_their_ids(spark, scratch):
    item = "How many of the seven bridges of the old town can be crossed twice before the fair begins"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [(None, f"{article('a')} {item}"), (None, article("b")), (5, f"{item} {article('c')}"), (5, article("d")), (6, "")]
    left = pipeline.drop_leaked_documents(spark, documents(spark, texts), scratch).collect()
    assert sorted(r["text"] for r in left) == ["", article("b"), article("d")]


def test_tokenisation_covers_every_document_left(spark):
    texts = [(1, "One two"), (2, ""), (None, "One two"), (2, "three")]
    coded = pipeline.encode_documents(spark, documents(spark, texts), "").collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"] > 0) for r in coded) == [(0, True), (1, True), (2, False), (2, True)]
    empty = pipeline.encode_documents(spark, documents(spark, []), "")
    assert empty.count() == 0


def test_whole_pipeline_runs_over_a_folder_of_tables(spark, small_dir):
    coded = pipeline.run(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert 0 < coded.count() < docs.count()
    assert coded.select("doc_id").distinct().count() == coded.count()
