"""Find passages of benchmark items in documents by the q-gram lemma.

Texts are compared by their letters and digits alone, with A-Z lower-cased.
If a region of a document matches an item of m characters with at most k edits,
the two share at least m - q + 1 - k * q runs of q characters, all within a
narrow band of diagonals (place in the document less place in the item).  So
the shared runs are counted in overlapping bands, bands that reach the bound
are kept, and a banded alignment settles each of them.  The bound is that of the
smallest part of an item that counts, so parts are found as well.

With q = 8 a run of bytes is one 64-bit number, and runs are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F, types as T

from cohortlens.llm.hashing import LOWER, Texts, slices

Q = 8
_FILTER_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
# Bytes that count: letters, digits and everything beyond ASCII.
_SOLID = np.zeros(256, bool)
_SOLID[128:] = True
for _first, _last in ("09", "az", "AZ"):
    _SOLID[ord(_first):ord(_last) + 1] = True


def _grams(solid: np.ndarray) -> np.ndarray:
    """Every run of eight bytes as one number."""
    count = max(0, len(solid) - Q + 1)
    out = np.empty(count, np.uint64)
    for k in range(min(Q, count)):
        part = len(out[k::Q])
        out[k::Q] = solid[k:k + part * Q].view("<u8")
    return out


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams * _SPREAD) >> np.uint64(64 - _FILTER_BITS)


def edit_distance_in_band(item: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """Fewest edits between ``item`` and any part of ``region``, and where that part ends."""
    steps = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for at, byte in enumerate(item, 1):
        best = np.minimum(row + 1, at)
        best[0] = at
        np.minimum(best[1:], row[:-1] + (region != byte), out=best[1:])
        row = np.minimum.accumulate(best - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


def _best_end(item: np.ndarray, region: np.ndarray, penalty: int, anchored: bool) -> tuple[int, int]:
    """Where the best alignment of a part of ``item`` ends in both; an anchored one starts at their start.

    Equal letters count 1, and each edit takes ``penalty`` away.
    """
    steps = np.arange(len(region) + 1) * penalty
    row = -steps if anchored else np.zeros(len(region) + 1, np.int64)
    top, where = 0, (0, 0)
    for at, byte in enumerate(item, 1):
        best = row - penalty
        np.maximum(best[1:], row[:-1] + np.where(region == byte, 1, -penalty), out=best[1:])
        if not anchored:
            np.maximum(best, 0, out=best)
        row = np.maximum.accumulate(best + steps) - steps
        end = int(row.argmax())
        if row[end] > top:
            top, where = row[end], (at, end)
    return where


def quoted_part(item: np.ndarray, region: np.ndarray, edit_percent: int, least: int) -> tuple[int, int, int] | None:
    """The longest part of ``item`` in ``region``: its place there, and the edits with all letters left out.

    None if the part is shorter than ``least`` or has too many edits.
    """
    for penalty in (6, 12):
        last, end = _best_end(item, region, penalty, False)
        size, length = _best_end(item[:last][::-1], region[:end][::-1], penalty, True)
        if size < least:
            continue
        cost, _ = edit_distance_in_band(item[last - size:last], region[end - length:end])
        if 100 * cost <= edit_percent * size:
            return end - length, end, cost + len(item) - size
    return None


class PassageIndex:
    """The runs of a block of benchmark items, and the search for them."""

    def __init__(self, items: list[tuple[object, str]], edit_percent: int, min_chars: int, piece_chars: int,
                 part_percent: int):
        self.ids, self.pieces = [], []
        for item, text in items:
            data = np.frombuffer((text or "").encode(), np.uint8)
            solid = LOWER[data[_SOLID[data]]]
            if len(solid) < min_chars:
                continue
            count = max(1, round(len(solid) / piece_chars))
            bounds = np.linspace(0, len(solid), count + 1).astype(int)
            for start, end in zip(bounds[:-1], bounds[1:]):
                self.ids.append(item)
                self.pieces.append(solid[start:end])
        grams = [_grams(p) for p in self.pieces]
        length = np.array([len(p) for p in self.pieces], np.int64)
        self.edits = length * edit_percent // 100
        self.edit_percent = edit_percent
        self.part = np.maximum(min_chars, -(-length * part_percent // 100))
        # Runs that a part of each size shares at least, then the fewest of all sizes that count.
        sizes = np.arange(int(length.max(initial=0)) + 1)
        shared = np.maximum(1, sizes - Q + 1 - sizes * edit_percent // 100 * Q)
        self.least = np.array([shared[a:b + 1].min() for a, b in zip(self.part, length)], np.int64)
        self.half = 2 * int(self.edits.max(initial=0)) + 1
        # Keeps band numbers positive where an item starts before the text does.
        self.shift = int(length.max(initial=0)) // self.half + 2
        all_grams = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(all_grams, kind="stable")
        self.owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else order
        self.grams, self.first = np.unique(all_grams[order], return_index=True)
        self.first = np.append(self.first, len(order))
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        self.known[_bucket(self.grams)] = True

    def search(self, texts: Texts) -> Iterator[tuple[int, object, int, int, int]]:
        """Yield text number, item, start and end byte in the text, and edits."""
        at = np.flatnonzero(_SOLID[texts.bytes])
        solid = LOWER[texts.bytes[at]]
        bounds = np.searchsorted(at, texts.bounds)
        grams = _grams(solid)
        found = np.flatnonzero(self.known[_bucket(grams)])
        if not len(found) or not len(self.grams):
            return
        rank = np.minimum(np.searchsorted(self.grams, grams[found]), len(self.grams) - 1)
        exact = self.grams[rank] == grams[found]
        found, rank = found[exact], rank[exact]
        text = np.searchsorted(bounds, found, "right") - 1
        inside = found + Q <= bounds[text + 1]
        found, rank, text = found[inside], rank[inside], text[inside]

        # One hit for each place of the run in the items.
        times = self.first[rank + 1] - self.first[rank]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        entry = np.repeat(self.first[rank], times) + nth
        piece, place = self.owner[entry], self.place[entry]
        found, text = np.repeat(found, times), np.repeat(text, times)
        band = (found - bounds[text] - place) // self.half + self.shift

        # Bands overlap by half: a hit counts in its own band and in the one before.
        width = int(band.max(initial=0)) + 2
        key = (text * len(self.pieces) + piece) * width + band
        keys, back = np.unique(np.concatenate((key, key - 1)), return_inverse=True)
        places = np.unique(back * (int(place.max(initial=0)) + 1) + np.concatenate((place, place)))
        counts = np.bincount(places // (int(place.max(initial=0)) + 1), minlength=len(keys))
        full = keys[counts >= self.least[keys // width % max(1, len(self.pieces))]].tolist()
        last = None
        for pair, bands in groupby(full, lambda k: k // width):
            number, piece_at = divmod(pair, len(self.pieces))
            own, edits = self.pieces[piece_at], int(self.edits[piece_at])
            whole, parts = [], []
            for band_at in (k % width for k in bands):
                begin = bounds[number] + (band_at - self.shift) * self.half - edits
                stop = min(begin + 2 * self.half + 2 * edits + len(own), bounds[number + 1])
                begin = max(begin, bounds[number])
                region = solid[begin:stop]
                cost, end = edit_distance_in_band(own, region)
                if cost <= edits:
                    # The same search backwards gives the start.
                    _, length = edit_distance_in_band(own[::-1], region[:end][::-1])
                    match = (begin + end - length, begin + end, cost)
                    if match not in whole[-1:]:
                        whole.append(match)
                elif part := quoted_part(own, region, self.edit_percent, int(self.part[piece_at])):
                    parts.append((begin + part[0], begin + part[1], part[2]))
            # Neighbouring bands show the same passage, some of them less of it.
            for part in sorted(parts, key=lambda m: m[2]):
                if all(part[1] <= other[0] or other[1] <= part[0] for other in whole):
                    whole.append(part)
            for start, end, cost in whole:
                match = (number, self.ids[piece_at], int(at[start] - texts.bounds[number]),
                         int(at[end - 1] + 1 - texts.bounds[number]), cost)
                if match != last:
                    yield match
                last = match


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", edit_percent: int = 8, min_chars: int = 32,
                  piece_chars: int = 256, block_chars: int = 4_000_000, part_percent: int = 60) -> DataFrame:
    """List where documents repeat benchmark items, wholly or in large part.

    An item counts as found where its letters and digits match with edits of at
    most ``edit_percent`` of their number, or where a part of at least
    ``part_percent`` of them does.  Items of more than ``piece_chars`` are
    searched for piece by piece, and each piece counts like an item.  Items with
    fewer than ``min_chars`` letters and digits prove nothing and never match.

    Returns one row per match: ``id_col``, ``item_col``, ``start`` and ``end``
    (bytes in the UTF-8 text) and ``edits``, which counts letters left out too.  NULL and empty texts match
    nothing; repeated documents and repeated items each match.  The benchmark is
    searched for in blocks of about ``block_chars``, one pass over the
    documents for each, so it may have any size.
    """
    items = benchmark.select(F.col(f"`{item_col}`").alias("_item"), F.col(f"`{text_col}`").alias("_text"))
    total = items.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    blocks = max(1, -(-total // block_chars))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("_item", "_text"), F.lit(blocks)) == block).collect()
        index = PassageIndex(sorted(map(tuple, part), key=str), edit_percent, min_chars, piece_chars, part_percent)
        matches = docs.select(F.col(f"`{id_col}`"), F.explode(
            _searcher(docs.sparkSession, index, items.schema["_item"].dataType)(F.col(f"`{text_col}`"))).alias("_m"))
        rows = matches.select(f"`{id_col}`", F.col("_m.item").alias(item_col), "_m.start", "_m.end", "_m.edits")
        found = rows if found is None else found.union(rows)
    return found


def _searcher(spark: SparkSession, index: PassageIndex, item_type: T.DataType):
    shared = spark.sparkContext.broadcast(index)
    fields = [T.StructField("item", item_type), *(T.StructField(n, T.LongType()) for n in ("start", "end", "edits"))]
    kind = T.ArrayType(T.StructType(fields))
    from pyspark.sql.pandas.types import to_arrow_type
    arrow_kind = to_arrow_type(kind)

    @F.arrow_udf(kind)
    def search(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = []
        for part in slices(texts):
            rows: list[list[dict]] = [[] for _ in range(len(part))]
            for number, item, start, end, edits in shared.value.search(Texts(part)):
                rows[number].append({"item": item, "start": start, "end": end, "edits": edits})
            out += rows
        return pa.array(out, arrow_kind)
    return search


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document repeats a benchmark item."""
    return find_passages(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         spark.read.parquet(f"{data_dir}/benchmark.parquet"))
