"""Compress vectors to short codes by learned codebooks.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in the codebook of its position.  Codebooks are refined in
rounds: every task sums the parts nearest to each entry, and the driver only
receives one total per entry.

The nearest entry is found with a geometric near-neighbour access tree: each
node has some split points, gives every other entry to the nearest of them, and
stores how near and how far the entries of each child lie from each split
point.  A query's distances to the split points then rule out whole children.
Roots are rounded so that a child is only passed over if all its entries are
farther away than the best one; what remains is compared by whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F, types as T

from cohortlens.session import checkpoint_dir

# Children of a tree node, and entries that are not worth splitting any more.
SPLIT_POINTS, FEW_ENTRIES = 12, 16
# More than the relative error of a root, a sum or a difference of doubles.
ROUNDING = 1e-14


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two arrays of whole numbers."""
    largest = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    if 4 * a.shape[1] * int(largest) ** 2 < 1 << 53:
        # Every number on the way is a whole number that a double holds exactly.
        x, y = a.astype(np.float64), b.astype(np.float64)
        return ((x * x).sum(axis=1)[:, None] - 2 * (x @ y.T) + (y * y).sum(axis=1)).astype(np.int64)
    total = np.zeros((len(a), len(b)), np.int64)
    for k in range(a.shape[1]):
        total += (a[:, k, None] - b[None, :, k]) ** 2
    return total


class EntryTree:
    """Finds the nearest of some entries, the first one if several are equally near."""

    def __init__(self, entries: np.ndarray, members: np.ndarray | None = None):
        members = np.arange(len(entries)) if members is None else members
        self.children: list[EntryTree | None] = []
        self.points, self.values = members, entries[members]
        if len(members) <= FEW_ENTRIES:
            return
        # Each split point is the entry farthest from those before it.
        chosen, gap = [0], squared_distances(self.values, self.values[:1])[:, 0]
        gap[0] = -1
        while len(chosen) < SPLIT_POINTS:
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, squared_distances(self.values, self.values[chosen[-1:]])[:, 0])
            gap[chosen] = -1
        chosen.sort()
        rest = np.setdiff1d(np.arange(len(members)), chosen)
        apart = squared_distances(self.values[rest], self.values[chosen])
        nearest, roots = apart.argmin(axis=1), np.sqrt(apart)
        self.points, self.values = members[chosen], self.values[chosen]
        # Row i, column j: distances of split point i to the entries of child j.
        self.low, self.high = np.zeros((2, len(chosen), len(chosen)))
        for j in range(len(chosen)):
            own = nearest == j
            self.children.append(EntryTree(entries, members[rest[own]]) if own.any() else None)
            if own.any():
                self.low[:, j] = roots[own].min(axis=0) * (1 - ROUNDING)
                self.high[:, j] = roots[own].max(axis=0) * (1 + ROUNDING)

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each query's nearest entry, and the squared distance to it."""
        best = np.full(len(queries), np.iinfo(np.int64).max)
        found = np.zeros(len(queries), np.int64)
        self._search(queries, np.arange(len(queries)), best, found)
        return found, best

    def _search(self, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, found: np.ndarray) -> None:
        if not len(rows):
            return
        apart = squared_distances(queries[rows], self.values)
        closest = apart.argmin(axis=1)
        least, entry = apart[np.arange(len(rows)), closest], self.points[closest]
        better = (least < best[rows]) | ((least == best[rows]) & (entry < found[rows]))
        best[rows[better]], found[rows[better]] = least[better], entry[better]
        if not self.children:
            return
        for j, child in enumerate(self.children):
            if child:
                child._search(queries, rows[closest == j], best, found)
        roots = np.sqrt(apart)
        near, far = roots * (1 - ROUNDING), roots * (1 + ROUNDING)
        for j, child in enumerate(self.children):
            if child:
                bound = np.maximum(near - self.high[:, j], self.low[:, j] - far).max(axis=1)
                open_ = (closest != j) & (bound * (1 - ROUNDING) <= np.sqrt(best[rows]) * (1 + ROUNDING))
                child._search(queries, rows[open_], best, found)


@dataclass(frozen=True)
class Codebooks:
    """Entries of whole numbers by part, entry and position within the part."""

    entries: np.ndarray
    scale: int

    @property
    def size(self) -> int:
        """Components of a vector."""
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def is_complete(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False))


def _whole_numbers(vectors: pa.Array, size: int, scale: int) -> np.ndarray:
    """Scaled components, rounded down; NULL vectors are left out."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    # Beyond this limit squared distances would not fit a 64-bit number.
    limit = isqrt((1 << 61) // size)
    return np.clip(np.floor(values * scale), -limit, limit).astype(np.int64)


def _totals(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """How many parts are nearest to each entry, and their sum by position."""
    parts, n_entries, width = books.entries.shape
    sums = [f"s{k}" for k in range(width)]
    schema = T.StructType([T.StructField(name, T.LongType()) for name in ["cell", "n", *sums]])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in books.entries]
        total = np.zeros((width + 1, parts * n_entries), np.int64)
        for batch in batches:
            rows = _whole_numbers(batch.column(0), books.size, books.scale)
            for p, tree in enumerate(trees):
                part = rows[:, p * width:(p + 1) * width]
                entry, own = tree.nearest(part)[0], slice(p * n_entries, (p + 1) * n_entries)
                total[0, own] += np.bincount(entry, minlength=n_entries)
                for k in range(width):
                    total[k + 1, own] += np.bincount(entry, part[:, k], n_entries).astype(np.int64)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(row[used]) for row in total)], schema.names)

    return vectors.mapInArrow(add_up, schema).groupBy("cell").agg(*(F.sum(name).alias(name) for name in schema.names[1:]))


def learn_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4,
                    n_entries: int = 256, rounds: int = 4, scale: int = 1024) -> Codebooks:
    """Learn one codebook for each of ``parts`` equal parts of the vectors.

    Components are scaled and rounded down to whole numbers.  Entries start as
    the parts of the vectors with the smallest ids and become, in each round,
    the mean of the parts nearest to them, rounded down; an entry without any
    stays.  Rows with equal ids are taken in the order of their vectors, those
    without an id last.

    Incomplete vectors are left out, and so are those with another length than
    the first vector that can be cut into parts.  Without any vector, or with
    fewer than ``n_entries``, there are fewer entries.
    """
    id_, vector = F.col(f"`{id_col}`").alias("_id"), F.col(f"`{vector_col}`").alias("_vector")
    usable = vectors.select(id_, vector).where(is_complete("_vector")).where((F.size("_vector") > 0) & (F.size("_vector") % parts == 0))
    order = [F.col("_id").asc_nulls_last(), F.col("_vector")]
    start = usable.orderBy(*order).limit(1).select(F.size("_vector")).first()
    if start is None:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
    size = start[0]
    usable = usable.where(F.size("_vector") == size)
    first = [row[0] for row in usable.orderBy(*order).limit(n_entries).select("_vector").collect()]
    entries = _whole_numbers(pa.array(first, pa.list_(pa.float64())), size, scale)
    entries = entries.reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        for cell, n, *sums in _totals(usable.select("_vector"), Codebooks(entries, scale)).collect():
            entries[divmod(cell, len(first))] = [total // n for total in sums]
    return Codebooks(entries, scale)


def encode_vectors(vectors: DataFrame, books: Codebooks, vector_col: str = "embedding") -> DataFrame:
    """Add each vector's ``codes`` (an entry's number by part) and their squared ``error``.

    They replace columns of the same names.  A vector that is incomplete or
    has another length than the codebooks gets NULL for both.
    """
    kind = T.StructType([T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])

    @F.arrow_udf(kind)
    def code(batch: pa.Array) -> pa.Array:
        trees, width = [EntryTree(book) for book in books.entries], books.entries.shape[2]
        rows = _whole_numbers(batch, books.size, books.scale)
        found = [tree.nearest(rows[:, p * width:(p + 1) * width]) for p, tree in enumerate(trees)]
        codes = np.stack([entry for entry, _ in found], axis=1).astype(np.int32)
        offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(trees))
        coded = pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, pa.array(codes.ravel())), pa.array(sum(error for _, error in found))],
            names=["codes", "error"])
        valid = np.asarray(pc.is_valid(batch))
        return coded.take(pa.array(np.cumsum(valid) - 1, mask=~valid))

    vector = F.col(f"`{vector_col}`")
    if not books.size:
        return vectors.withColumns({f.name: F.lit(None).cast(f.dataType) for f in kind})
    rows = vectors.select(F.struct(*(F.col(f"`{c}`") for c in vectors.columns)).alias("_row"), vector.alias("_vector"))
    fits = is_complete("_vector") & (F.size("_vector") == books.size)
    coded = rows.select("_row", code(F.when(fits, F.col("_vector"))).alias("_coded"))
    return coded.select(*(F.col("_row").getField(c).alias(c) for c in vectors.columns if c not in kind.names),
                        *(F.col("_coded").getField(name).alias(name) for name in kind.names))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code every complete embedding with 4 codebooks of 256 entries.

    ``label_error`` adds up the errors of all vectors with the same label.
    """
    checkpoint_dir(spark)
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    vectors = vectors.where(is_complete("embedding"))
    books = learn_codebooks(vectors)
    digits = F.transform("codes", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0")))
    coded = encode_vectors(vectors, books).select(
        "vec_id", "label", F.array_join(digits, "").alias("code"), "error").checkpoint()
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
