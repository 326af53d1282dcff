"""Drop lines that many documents share, such as menus and notices.

Every document lists the hashes of its normalised lines.  The hashes are
exploded and counted over distinct documents; those that reach the threshold
are joined back to find the positions to drop, and each text is put together
again from the lines that stay.  Only hashes and positions are exploded and
counted; a text itself moves once, to meet its positions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F, types as T

from cohortlens.llm.hashing import Texts, slices
from cohortlens.session import checkpoint_dir


def _line_keys(min_chars: int):
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def keys(texts: pa.Array) -> pa.Array:
        values, counts = [], [np.zeros(1, np.int64)]
        for part in slices(texts):
            lines = Texts(part, lower=True)
            begin, end, first = lines.lines()
            starts, ends, _ = lines.words()
            head, tail = np.searchsorted(starts, begin), np.searchsorted(starts, end)
            filled = head < tail
            begin, end = starts[head[filled]], ends[tail[filled] - 1]
            chars = np.concatenate(([0], np.cumsum((lines.bytes & 0xC0) != 0x80)))
            enough = chars[end] - chars[begin] >= max(1, min_chars)
            counted = np.zeros(len(filled), bool)
            counted[np.flatnonzero(filled)[enough]] = True
            hashes = np.zeros(len(filled), np.uint64)
            hashes[counted] = lines.hashes(begin[enough], end[enough])
            values.append(pa.array(hashes.view(np.int64), mask=~counted))
            counts.append(np.diff(first))
        offsets = np.cumsum(np.concatenate(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.concat_arrays(values) if values else pa.array([], pa.int64()))
    return keys


@F.arrow_udf(T.StringType())
def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    kept = []
    for text, positions in zip(texts, dropped):
        if not positions.is_valid:
            kept.append(None)
            continue
        lines = text.as_py().split("\n")
        for position in positions.as_py():
            lines[position] = None
        kept.append("\n".join(line for line in lines if line is not None))
    return pa.array(kept, pa.string())


def _text_key(text: Column) -> list[Column]:
    """Two independent 64-bit hashes that stand for a text in joins."""
    return [F.xxhash64(text).alias("_text_a"), F.xxhash64(F.lit(1), text).alias("_text_b")]


def drop_common_lines(docs: DataFrame, text_col: str = "text", min_docs: int = 10, min_chars: int = 1,
                      groups: DataFrame | None = None, group_key: Column | None = None) -> DataFrame:
    r"""Remove every line whose key occurs in at least ``min_docs`` documents.

    A line's key is the line without white space at its ends and with A-Z
    lower-cased; keys shorter than ``min_chars`` code points are never
    dropped.  Returns the columns of ``docs`` with the shortened text, and
    ``n_lines`` (before dropping) and ``n_dropped``, which replace columns of
    the same names.

    Every row counts as one document, repeated rows included, and a line
    counts once per document.  A NULL text has one empty line and stays NULL;
    a text that loses all its lines becomes empty.

    With ``groups``, rows of one group count as one document together, so that
    copies of an article don't make its lines common.  ``groups`` has ``key``
    and ``component_id``, and ``group_key`` is the key of a row of ``docs``.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    row = [] if groups is None else [group_key.alias("key")]
    lines = docs.select(*_text_key(text), *row, _line_keys(min_chars)(text).alias("_keys")).checkpoint()
    common = (lines.select(F.explode(F.array_distinct("_keys")).alias("_key")).where("_key IS NOT NULL")
              .groupBy("_key").count().where(F.col("count") >= min_docs).select("_key"))
    if groups is not None:
        # A line in enough groups is in enough rows, so only those lines are counted again.
        common = (lines.select("key", F.explode(F.array_distinct("_keys")).alias("_key")).join(common, "_key", "left_semi")
                  .join(groups.select("key", "component_id"), "key").select("_key", "component_id").distinct()
                  .groupBy("_key").count().where(F.col("count") >= min_docs).select("_key"))
    dropped = (lines.select("_text_a", "_text_b", F.posexplode("_keys").alias("_at", "_key"))
               .join(common, "_key", "left_semi")
               .groupBy("_text_a", "_text_b").agg(F.collect_set("_at").alias("_dropped")))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), *_text_key(text))
    own = F.col("_row").getField(text_col)
    shortened = _without_lines(F.when(F.col("_dropped").isNotNull(), own), F.col("_dropped"))
    kept = rows.join(dropped, ["_text_a", "_text_b"], "left").withColumn("_kept", F.coalesce(shortened, own))
    counts = {
        "n_lines": F.coalesce(F.length(own) - F.length(F.replace(own, F.lit("\n"), F.lit(""))), F.lit(0)) + 1,
        "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)),
    }
    return kept.select(
        *(F.col("_kept").alias(c) if c == text_col else F.col("_row").getField(c).alias(c)
          for c in docs.columns if c not in counts),
        *(value.cast("long").alias(name) for name, value in counts.items()))


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its lines, how many were dropped as common, and the SHA-256 of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
