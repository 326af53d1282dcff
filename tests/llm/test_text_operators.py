"""Corpus operators against plain Python versions, on documents made up here and on the test tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import bpe, decontamination, line_dedup, near_dedup, quality_classifier, quality_rules, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}
SPACE = " \t\n\x0b\x0c\r"
SENTENCE = "the quick brown fox jumps over the lazy dog and runs far away from here"

# Made up for the test: NULL, empty, blank, repeated, tied, non-ASCII and very long texts.
ODD_TEXTS = [
    None, "", " \t\n", "one", "One two", "one two\n", SENTENCE, SENTENCE, SENTENCE.upper(), SENTENCE + " today",
    "ñandú Σίσυφος İstanbul 漢字 \x1c x\u00a0y\u2003z", "a a a a a a\na a a a a a\n\n b", "x" * 5000,
    " ".join(f"w{i}" for i in range(30_000)), "\n".join(["same line"] * 50), "Same line \n<|endoftext|>it's 12% off!!",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "kept as it is", 7) for i, t in enumerate(ODD_TEXTS)] + [(3, "one", "again", 7), (None, SENTENCE, "no id", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, _own string, n_lines long").repartition(3)


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")


@pytest.fixture(scope="module", params=["odd", "table"])
def docs(request, odd_docs, documents):
    return odd_docs if request.param == "odd" else documents


def texts_of(docs):
    return [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]


def base_counts(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_and_limits(spark, docs, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    judged = quality_rules.apply_quality_rules(docs, labels)
    rows = judged.select("doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept").collect()
    assert len(rows) == docs.count()
    for row in rows:
        counts = base_counts(row["text"])
        assert tuple(row[2:7]) == counts
        assert row["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (row["base_failed"] and row["kept"])


def test_learned_rules_reject_poor_documents_and_keep_good_ones(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    # Learned on half of the labels, judged on the other half.
    judged = quality_rules.apply_quality_rules(docs, labels.where("doc_id % 2 = 0"))
    seen = judged.where("NOT base_failed").join(labels.where("doc_id % 2 = 1"), "doc_id")
    share = {r["quality"]: r["kept"] for r in seen.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.97 and share[0] < 0.2


def test_rules_without_labels(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    judged = quality_rules.apply_quality_rules(odd_docs, none)
    assert judged.where("kept = base_failed").isEmpty()


def similar_components(texts):
    shingles = {}
    for doc, text in texts:
        words = WORD.findall((text or "").translate(LOWER))
        shingles[doc] = ({tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5
                         else {tuple(words)} - {()})
    root = {doc: doc for doc in shingles}
    holders = defaultdict(list)
    for doc in sorted(shingles):
        for other, shared in Counter(o for s in shingles[doc] for o in holders[s]).items():
            if 100 * shared >= 85 * (len(shingles[doc]) + len(shingles[other]) - shared):
                a, b = root[doc], root[other]
                root = {d: min(a, b) if r in (a, b) else r for d, r in root.items()}
        for s in shingles[doc]:
            holders[s].append(doc)
    return {doc: (len(shingles[doc]), root[doc], root[doc] == doc) for doc in shingles}


def test_near_duplicate_groups(docs):
    known = docs.where("doc_id IS NOT NULL")
    expected = similar_components(texts_of(known))
    found = near_dedup.near_duplicate_groups(docs)
    assert found.count() == docs.count()
    assert {tuple(r) for r in found.where("doc_id IS NOT NULL").collect()} == {(d, *v) for d, v in expected.items()}


def test_star_of_near_copies_is_one_group_through_its_centre(spark):
    # Made up: copies that each change other words, so they resemble the original more than each other.
    words = [f"w{i}" for i in range(300)]
    rows = [(100, " ".join(words))]
    for copy in range(30):
        changed = {(copy * 9 + k * 97) % 300 for k in range(4)}
        rows.append((copy, " ".join("new" if i in changed else w for i, w in enumerate(words))))
    expected = similar_components(rows)
    found = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(d, *v) for d, v in expected.items()}


def test_common_lines_are_dropped_everywhere(docs):
    texts = texts_of(docs)
    keys = [[line.strip(SPACE).translate(LOWER) for line in (t or "").split("\n")] for _, t in texts]
    found_in = Counter(key for own in keys for key in set(own))
    expected = Counter()
    for (doc, text), own in zip(texts, keys):
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, own) if not key or found_in[key] < 3]
        expected[doc, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    found = line_dedup.drop_common_lines(docs, min_docs=3)
    assert set(docs.columns) <= set(found.columns)
    assert Counter(map(tuple, found.select("doc_id", "text", "n_lines", "n_dropped").collect())) == expected


def test_shards_are_even_and_numbered_without_gaps(docs):
    rows = sharding.assign_shards(docs, shards=4).select("doc_id", "size", "text_crc32", "shard", "slot").collect()
    texts = Counter((d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in texts_of(docs))
    assert Counter(tuple(r)[:3] for r in rows) == texts
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    largest = max(r["size"] for r in rows)
    assert max(sizes.values()) <= max(largest, 1.1 * sum(sizes.values()) / 4)


def test_a_group_larger_than_a_shard_is_dealt_out(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "copy").otherwise(
        F.concat(F.lit("t"), F.col("id"))).alias("text"))
    sizes = [r["s"] for r in sharding.assign_shards(rows, shards=8).groupBy("shard").agg(F.sum("size").alias("s")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.05 * min(sizes)


def test_best_fit_decreasing():
    assert sharding.best_fit_decreasing([4, 8, 1, 4, 2, 1], 10) == [1, 0, 1, 1, 0, 1]
    assert sharding.best_fit_decreasing([], 10) == []
    assert max(sharding.pack_evenly([5] * 16, 4)) == 3


def test_passages_with_few_edits_are_found(spark):
    item = "Which of these rivers, long and winding, reaches the northern sea after crossing seven different countries?"
    edited = item.replace("winding", "widing").replace("seven", "sevem")
    # Made up for the test: a passage hidden in other text, unchanged, reformatted, edited and rewritten.
    texts = [f"Intro text here. {item} And more.", item.upper().replace(" ", "\n "), f"é {edited}", SENTENCE * 3,
             item[:50], None, "", "x y z " * 5000 + item]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    bench = spark.createDataFrame([("a", item), ("short", "fox"), (None, None), ("b", "")], "item_id string, text string")
    found = {r["doc_id"]: r for r in decontamination.find_passages(docs, bench).collect()}
    assert sorted(found) == [0, 1, 2, 7]
    assert {r["item_id"] for r in found.values()} == {"a"} and found[2]["edits"] == 2 and found[0]["edits"] == 0
    where = slice(found[0]["start"], found[0]["end"])
    assert texts[0].encode()[where].decode() == item.rstrip("?")
    blocks = decontamination.find_passages(docs, bench, block_chars=40)
    assert {r["doc_id"] for r in blocks.collect()} == set(found)
    assert decontamination.find_passages(docs, bench.limit(0)).isEmpty()


def test_large_parts_of_an_item_are_found(spark):
    item = "".join(f"{hashlib.md5(str(n).encode()).hexdigest()} " for n in range(6))
    # Made up for the test: 85, 70 and 40 percent of an item, from its start, middle and end.
    parts = [item[:168], item[15:183], item[30:], item[:139], item[:79], item[100:180]]
    docs = spark.createDataFrame([(i, f"{SENTENCE}. {p} {SENTENCE}") for i, p in enumerate(parts)], "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame([("a", item)], "item_id string, text string")).collect()
    assert sorted(r["doc_id"] for r in found) == [0, 1, 2, 3]
    for row in found:
        quoted = f"{SENTENCE}. {parts[row['doc_id']]} {SENTENCE}"[row["start"]:row["end"]]
        assert abs(len(quoted) - len(parts[row["doc_id"]])) < 8 and row["edits"] > 20


def test_passages_on_the_tables(spark, documents, small_dir):
    def solid(text):
        return re.sub(r"[\x00-/:-@\[-`{-\x7f]", "", text or "").lower()
    bench = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    items = [(r["item_id"], solid(r["text"])) for r in bench.collect()]
    expected = {(d, i) for d, t in texts_of(documents) for i, own in items if own in solid(t)}
    found = decontamination.find_passages(documents, bench)
    assert {(r["doc_id"], r["item_id"]) for r in found.where("edits = 0").collect()} == expected


def test_tokens_equal_those_of_the_tokenizers_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()
    expected = Counter()
    for doc, text in texts_of(docs):
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[doc, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))] += 1
    assert Counter(map(tuple, bpe.token_digests(docs, path).collect())) == expected


def test_separate_columns_equal_the_round_trip(spark, odd_docs):
    codec = bpe.BytePairCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    both = codec.round_trip(odd_docs.withColumn("decoded", F.lit("to be replaced")))
    assert both.columns == [*odd_docs.columns, "ids", "decoded"]
    rows = both.withColumns({"own_ids": codec.encode("text"), "own_text": codec.decode("ids")}).collect()
    assert len(rows) == odd_docs.count()
    assert all(r["ids"] == r["own_ids"] and r["decoded"] == r["own_text"] for r in rows)
    assert all((r["text"] is None) == (r["ids"] is None) == (r["decoded"] is None) for r in rows)


def test_words_in_use_are_encoded_once(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = bpe.Tokenizer(file.read())
    encoded, encode = Counter(), tokenizer.automaton.encode
    monkeypatch.setattr(tokenizer.automaton, "encode", lambda word: encoded.update([word.strip()]) or encode(word))
    monkeypatch.setattr(bpe, "KEPT_WORDS", 4)
    # Made up for the test: one word comes again and again, alone and among signs, between others that come once.
    others = [a + b for a in "abcdef" for b in "abcdef"]
    for other in others:
        tokenizer.encode(f"heart {other} (heart)")
    assert encoded["heart"] == 1 and all(encoded[other] == 1 for other in others)


def test_automaton_agrees_with_merging_step_by_step():
    from itertools import product

    merges = [("a", "b"), ("a", "a"), ("b", "a"), ("ab", "a"), ("aa", "b"), ("aba", "b"), ("aa", "aa")]
    vocabulary = {t: i for i, t in enumerate(["a", "b", *(x + y for x, y in merges)])}
    automaton = bpe.TokenAutomaton(vocabulary, merges)
    for size in range(1, 10):
        for word in map("".join, product("ab", repeat=size)):
            parts = list(word)
            while pairs := [m for m in merges if m in zip(parts, parts[1:])]:
                joined, at = [], 0
                while at < len(parts):
                    step = 2 if tuple(parts[at:at + 2]) == pairs[0] else 1
                    joined.append("".join(parts[at:at + step]))
                    at += step
                parts = joined
            assert automaton.encode(word) == [vocabulary[p] for p in parts], word


def test_quality_scores_on_held_out_documents(spark, medium_dir):
    scored = quality_classifier.documents_by_quality(spark, medium_dir)
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    assert scored.where("score IS NULL OR score < 0 OR score > 1 OR predicted <> int(score >= 0.3)").isEmpty()
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert right.first()[0] > 0.95


def test_quality_scores_of_odd_rows(spark, odd_docs, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    for known in (labels, labels.limit(0)):
        scored = quality_classifier.score_quality(odd_docs, known, F.col("doc_id") % 5 == 0)
        assert scored.count() == odd_docs.count() and scored.where("score IS NULL").isEmpty()


def test_isotonic_shares_never_fall():
    import numpy as np
    shares = quality_classifier.isotonic(np.array([1.0, 0, 3, 1, 4]), np.array([2.0, 2, 4, 4, 4]))
    assert shares.tolist() == [0.25, 0.25, 0.5, 0.5, 1.0]


@pytest.mark.parametrize("operator", [
    lambda d, l, b: quality_rules.apply_quality_rules(d, l), lambda d, l, b: near_dedup.near_duplicate_groups(d),
    lambda d, l, b: line_dedup.drop_common_lines(d), lambda d, l, b: sharding.assign_shards(d),
    lambda d, l, b: decontamination.find_passages(d, b),
    lambda d, l, b: quality_classifier.score_quality(d, l, F.lit(False))])
def test_empty_tables(documents, spark, small_dir, operator):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    bench = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    assert operator(documents.limit(0), labels, bench).count() == 0


def test_quality_rules_leave_the_callers_columns_alone(spark):
    docs = spark.createDataFrame([(1, "a b c", 7, 0.5, "mine")], "doc_id long, text string, n_lines int, digits_per_char double, x string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    row = quality_rules.apply_quality_rules(docs, labels).first()
    assert (row["n_lines"], row["digits_per_char"], row["x"], row["n_words"]) == (7, 0.5, "mine", 3)


def test_tokenizers_of_another_kind_are_refused(spark, scratch):
    path = os.path.join(scratch, "bytes.json")
    with open(path, "w") as file:
        file.write('{"model": {"vocab": {}, "merges": []}, "added_tokens": []}')
    with pytest.raises(ValueError, match="whole words"):
        bpe.BytePairCodec(spark, path)
