"""Rank all documents for each of a set of queries by the words they share.

Each task searches its own documents and returns its best ones; the best of
those are the result.  A task gathers the occurrences of query terms in blocks
of documents.  For each query it then takes one term after another, the rarest
first, and adds the term's scores to the accumulators of the documents that
hold it.  Once all remaining terms together cannot lift a new document to the
k-th best score so far, no more accumulators are created, and only those that
exist are brought to their full scores.

Scores follow Okapi BM25 in whole numbers, so they are the same on every
machine and in every order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F, types as T

from cohortlens.llm.hashing import Texts, slices
from cohortlens.session import checkpoint_dir

# Terms consist of ASCII letters and digits and of all characters beyond ASCII.
_TERM_BYTES = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
BREAKS = ~np.isin(np.arange(256), list(_TERM_BYTES))
# Bytes of query texts that are searched at once, and occurrences in a block of documents.
QUERY_BYTES, BLOCK_OCCURRENCES = 1 << 22, 1 << 20
# The parts into which documents are dealt before the best of each query are brought together.
PARTS = 64


@dataclass(frozen=True)
class QuerySet:
    """The hashes of all terms in order, and each query's terms by their places there."""

    terms: np.ndarray
    queries: list[np.ndarray]


def _query_set(texts: list[list[str]]) -> QuerySet:
    hashed = []
    for parts in texts:
        words = Texts(pa.array(parts, pa.large_string()), lower=True)
        hashed.append(np.unique(words.hashes(*words.words(BREAKS)[:2])))
    terms = np.unique(np.concatenate(hashed)) if hashed else np.zeros(0, np.uint64)
    return QuerySet(terms, [np.searchsorted(terms, own) for own in hashed])


def _occurrences(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of terms in each text; then text, term and count of every query term found."""
    words = Texts(texts, lower=True)
    starts, ends, first = words.words(BREAKS)
    hashes, n_terms = words.hashes(starts, ends), np.diff(first)
    place = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
    known = terms[place] == hashes if len(terms) else np.zeros(len(hashes), bool)
    cells = np.repeat(np.arange(len(words)), n_terms)[known] * len(terms) + place[known]
    cells, count = np.unique(cells, return_counts=True)
    return n_terms, *np.divmod(cells, max(len(terms), 1)), count


def _collection_counts(docs: DataFrame, shared) -> dict[int, tuple[int, int]]:
    """For each term, the documents that hold it; under -1, documents with terms and all their terms."""
    schema = T.StructType([T.StructField(name, T.LongType()) for name in ("term", "docs", "uses")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value.terms
        holding, filled, uses = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for part in slices(batch.column("_text")):
                n_terms, _, term, _ = _occurrences(part, terms)
                holding += np.bincount(term, minlength=len(terms))
                filled, uses = filled + int((n_terms > 0).sum()), uses + int(n_terms.sum())
        found = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *found.tolist()]), pa.array([filled, *holding[found].tolist()]),
             pa.array([uses, *[0] * len(found)])], schema.names)

    counts = docs.select("_text").mapInArrow(count, schema).groupBy("term").agg(F.sum("docs"), F.sum("uses"))
    return {term: (n, uses) for term, n, uses in counts.collect()}


class Ranking:
    """The best documents so far for one query: the highest scores, then the smallest ids."""

    def __init__(self, k: int):
        self.k, self.rows = k, np.zeros((3, 0), np.int64)

    def threshold(self) -> int:
        """What a further document must score at least."""
        return int(self.rows[0, -1]) if self.rows.shape[1] == self.k else 1

    def add(self, score: np.ndarray, no_id: np.ndarray, ids: np.ndarray) -> None:
        rows = np.concatenate((self.rows, np.stack((score, no_id, ids))), axis=1)
        self.rows = rows[:, np.lexsort((rows[2], rows[1], -rows[0]))[:self.k]]


def best_in_block(order: np.ndarray, bounds: np.ndarray, n_docs: int, doc: np.ndarray, score: np.ndarray,
                  best_score: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``k`` best of a query, with their exact scores.

    ``order`` lists the query's terms, the rarest first.  The occurrences of term
    ``t`` are ``bounds[t]`` to ``bounds[t + 1]`` in ``doc`` and ``score``, and
    ``best_score[t]`` is the highest of them.  Documents under ``least`` are left out.
    """
    total = np.zeros(n_docs, np.int64)
    remaining = np.concatenate((np.cumsum(best_score[order][::-1])[::-1][1:], [0]))
    creating = True
    for term, rest in zip(order, remaining):
        part = slice(bounds[term], bounds[term + 1])
        if creating:
            total[doc[part]] += score[part]
            kth = max(least, int(np.partition(total, -k)[-k])) if n_docs >= k else least
            creating = rest >= kth
        else:
            known = total[doc[part]] > 0
            total[doc[part][known]] += score[part][known]
    if n_docs > k:
        least = max(least, int(np.partition(total, -k)[-k]))
    found = np.flatnonzero(total >= max(least, 1))
    return found, total[found]


def _best_of_tasks(docs: DataFrame, shared, weights: np.ndarray, rarity: np.ndarray, n_docs: int, n_uses: int,
                   k: int) -> DataFrame:
    """Each task's ``k`` best documents for every query: ``query``, ``score`` and ``doc_id``."""
    schema = T.StructType([T.StructField(name, T.LongType()) for name in ("query", "score", "doc_id")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value.terms
        orders = [own[np.argsort(rarity[own], kind="stable")] for own in shared.value.queries]
        rankings = [Ranking(k) for _ in orders]

        def rank_block(ids: list, parts: list) -> None:
            id_ = np.concatenate([i for i, _ in ids])
            no_id = np.concatenate([m for _, m in ids]).astype(np.int64)
            doc, term, score = (np.concatenate(column) for column in zip(*parts))
            by_term = np.argsort(term, kind="stable")
            doc, term, score = doc[by_term], term[by_term], score[by_term]
            bounds = np.searchsorted(term, np.arange(len(terms) + 1))
            held = np.diff(bounds) > 0
            best = np.zeros(len(terms), np.int64)
            if len(score):
                best[held] = np.maximum.reduceat(score, bounds[:-1][held])
            for ranking, order in zip(rankings, orders):
                order = order[held[order]]
                if len(order):
                    found, total = best_in_block(order, bounds, len(id_), doc, score, best, k, ranking.threshold())
                    ranking.add(total, no_id[found], id_[found])

        ids, parts, size, seen = [], [], 0, 0
        for batch in batches:
            texts, keys, at = batch.column("_text"), batch.column("_id"), 0
            for part in slices(texts):
                n_terms, doc, term, count = _occurrences(part, terms)
                long = 10 + 90 * n_terms * n_docs // max(n_uses, 1)
                score = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * long[doc]))
                own = keys.slice(at, len(part))
                ids.append((own.fill_null(0).to_numpy(zero_copy_only=False), own.is_null().to_numpy(zero_copy_only=False)))
                parts.append((doc + seen, term, score))
                at, seen, size = at + len(part), seen + len(part), size + len(doc) + len(part)
                if size >= BLOCK_OCCURRENCES:
                    rank_block(ids, parts)
                    ids, parts, size, seen = [], [], 0, 0
        if parts:
            rank_block(ids, parts)
        query = np.repeat(np.arange(len(rankings)), [r.rows.shape[1] for r in rankings])
        score, no_id, id_ = np.concatenate([r.rows for r in rankings], axis=1) if rankings else np.zeros((3, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(score), pa.array(id_, mask=no_id > 0)], schema.names)

    return docs.mapInArrow(search, schema)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", query_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every query.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  A term weighs more the fewer documents hold it, and counts less
    in longer documents and with each repetition.  Returns ``item_col``, ``rank``
    (from 1), ``doc_id`` and ``score``.

    Of equal scores, the smaller document id comes first, then those without an
    id.  Every row is a document of its own, even if ids or texts repeat.  NULL
    and empty texts have no terms.  Queries that share an id count as one with
    the terms of all.  Queries are taken in blocks of about ``QUERY_BYTES``,
    and each block passes over the documents twice.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("_id"), F.col(f"`{text_col}`").alias("_text"))
    items = queries.select(F.col(f"`{item_col}`").alias("item"), F.col(f"`{query_col}`").alias("text"))
    n_blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    dealt = items.where("text IS NOT NULL").withColumn("block", F.pmod(F.xxhash64("item"), F.lit(n_blocks)))
    number = T.StructField("query", T.LongType())
    results = None
    for block in range(n_blocks):
        own = dealt.where(F.col("block") == block).groupBy("item").agg(F.collect_set("text").alias("texts")).collect()
        shared = spark.sparkContext.broadcast(_query_set([r["texts"] for r in own]))
        n_terms = len(shared.value.terms)
        counts = _collection_counts(rows, shared)
        n_docs, n_uses = counts.pop(-1, (0, 0))
        holding = np.zeros(n_terms, np.int64)
        for term, (n, _) in counts.items():
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        found = _best_of_tasks(rows, shared, weights, holding, n_docs, n_uses, k)
        first = [F.desc("score"), F.col("doc_id").asc_nulls_last()]
        # Two steps, as a query may have candidates from very many tasks.
        part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
        found = found.withColumn("_rank", F.row_number().over(Window.partitionBy("query", part).orderBy(*first)))
        rank = F.row_number().over(Window.partitionBy("query").orderBy(*first))
        found = found.where(F.col("_rank") <= k).withColumn("rank", rank).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, r["item"]) for i, r in enumerate(own)],
                                      T.StructType([number, T.StructField(item_col, items.schema["item"].dataType)]))
        ranked = found.join(names, "query").select(item_col, F.col("rank").cast("int"), "doc_id", "score").checkpoint()
        shared.destroy()
        results = ranked if results is None else results.union(ranked)
    return results


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
