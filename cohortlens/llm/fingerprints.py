"""Fingerprints of documents that tell how much of one is contained in another.

Every run of five words is hashed, and a document's fingerprint holds each
hash below a fixed fraction of the hash range.  As the same hashes are chosen in
every document, the share of one fingerprint found in another estimates
how much of the text they share, even if one text is a thousand times longer;
and the union of two fingerprints is that of both texts together.

Everything here is made of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.session import checkpoint_dir

# One hash in so many is kept.
SCALE = 8


def _let(value: Column, then) -> Column:
    """``then(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), then)[0]


def fingerprint(text: Column, scale: int = SCALE, width: int = 5) -> Column:
    """The sorted hashes that stand for a text, as ``array<long>``.

    Words are runs without white space, lower-cased.  A text with fewer words
    than ``width`` counts as one run, and a text without any, or NULL, has an
    empty fingerprint.  If no hash lies below the fraction ``1 / scale``, the
    smallest one is kept, so that short texts can be compared as well.
    """
    limit = F.lit((1 << 64) // scale - (1 << 63) if scale > 1 else (1 << 63) - 1)
    plain = F.lower(F.coalesce(text, F.lit("")))
    words = F.filter(F.split(plain, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def runs(words: Column) -> Column:
        # Words beyond the end are NULL, which leaves a hash as it is.
        starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(1)))
        return F.transform(starts, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, width))))

    def chosen(hashes: Column) -> Column:
        few = F.filter(hashes, lambda h: h <= limit)
        return F.when(F.size(few) > 0, few).otherwise(F.array_compact(F.array(F.array_min(hashes))))

    return F.array_sort(F.array_distinct(_let(_let(words, runs), chosen)))


def merged(one: Column, other: Column) -> Column:
    """The fingerprint of two texts together, but for runs across their seam."""
    return F.array_sort(F.array_union(one, other))


def likeness(one: Column, other: Column) -> Column:
    """The share of the smaller fingerprint that the other one contains, from 0 to 1.

    An empty fingerprint is like another empty one and unlike all others.
    """
    smaller = F.least(F.size(one), F.size(other))
    return F.when(smaller > 0, F.size(F.array_intersect(one, other)) / smaller).otherwise((one == other).cast("double"))


def as_text(prints: Column) -> Column:
    """A fingerprint as Base64 of its 8-byte hashes."""
    return F.base64(F.unhex(F.array_join(F.transform(prints, lambda h: F.lpad(F.hex(h), 16, "0")), "")))


def successors(rows: DataFrame, column: str) -> DataFrame:
    """Each different value of ``column`` with the ``next`` larger one; the first follows the last.

    Values are dealt out by range and chained within each range; only the
    smallest value of every range is looked at together.
    """
    values = rows.select(column).distinct().repartitionByRange(column)
    values = values.withColumn("_range", F.spark_partition_id()).checkpoint()
    firsts = values.groupBy("_range").agg(F.min(column).alias("_first"))
    after = firsts.select("_range", F.lead("_first").over(Window.orderBy("_range")).alias("_after"))
    chained = values.withColumn("next", F.lead(column).over(Window.partitionBy("_range").orderBy(column)))
    start = firsts.select(F.min("_first")).scalar()
    return chained.join(after, "_range").select(column, F.coalesce("next", "_after", start).alias("next"))


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pair every document with the one of the next larger id: ``id``, ``half``, ``head``, ``prints``,
    ``next_text`` and ``next_prints``.

    ``half`` is half the number of code points, rounded down, and ``head`` is
    the text without that many at its end.  The first document follows the
    last.  Of rows that share an id, all have the same successor, and the
    greatest of their texts is what follows the document before them; rows
    without an id share one that comes before all others.  NULL texts count as
    empty.
    """
    checkpoint_dir(docs.sparkSession)
    # A struct is never NULL itself, so both sides of the join below read one and the same exchange.
    printed = docs.select(F.struct(F.col(f"`{id_col}`").alias("id")).alias("key"),
                          F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    follows = successors(printed, "key").checkpoint()
    printed = printed.withColumn("prints", fingerprint(F.col("text"))).repartition("key")
    half = F.floor(F.length("text") / 2).cast("int")
    heads = printed.join(follows, "key").select(
        "key", "next", half.alias("half"), "prints",
        F.substring("text", F.lit(1), F.length("text") - half).alias("head"))
    following = printed.groupBy(F.col("key").alias("next")).agg(F.max(F.struct("text", "prints")).alias("_next"))
    return heads.join(following, "next").select(
        "key.id", "half", "head", "prints", F.col("_next.text").alias("next_text"), F.col("_next.prints").alias("next_prints"))


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, and what it becomes when its second half is replaced.

    The last half of the text gives way to as much of the next document's
    beginning.  ``near_edited`` and ``near_next`` tell how like the fingerprint
    is to that of the edited text and to that of the next document.
    """
    pairs = with_next_text(spark.read.parquet(f"{data_dir}/documents.parquet"))
    edited = pairs.select(
        "id", "half", F.length("head").alias("_rest"), "prints", "next_prints",
        F.concat("head", F.substring("next_text", F.lit(1), F.col("half"))).alias("edited"))
    both = edited.withColumn("edited_prints", fingerprint(F.col("edited")))
    prints, edited_prints, next_prints = F.col("prints"), F.col("edited_prints"), F.col("next_prints")
    return both.select(
        F.col("id").alias("doc_id"), (F.col("_rest") + F.col("half")).cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"), as_text(prints).alias("fingerprint"),
        as_text(edited_prints).alias("edited_fingerprint"), likeness(prints, edited_prints).alias("near_edited"),
        likeness(prints, next_prints).alias("near_next"))
