"""Deal documents over shards of nearly equal size, copies kept together.

Best-fit-decreasing bin packing: groups of equal texts, largest first, each go
to the shard with the least room that still takes them.  The packing sees a
bounded number of items, whatever the number of documents: groups above a
small fraction of a shard are items of their own, all smaller groups are
bundled by their hash first.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import checkpoint_dir

# A group larger than a shard's fair share over GRAIN is packed by itself.
GRAIN = 256
BUNDLES = 4096
# Rows that are numbered together.
BLOCK_ROWS = 1 << 16


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item, in as few bins of ``capacity`` as the method finds.

    The open bins stand in order of their remaining room, so the tightest bin
    that fits is found by bisection.  An item above the capacity gets a bin of
    its own.
    """
    bins = [0] * len(sizes)
    room: list[tuple[int, int]] = []
    opened = 0
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(room, (sizes[item], -1))
        if at < len(room):
            left, target = room.pop(at)
        else:
            left, target = max(capacity, sizes[item]), opened
            opened += 1
        bins[item] = target
        insort(room, (left - sizes[item], target))
    return bins


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """Pack items with the smallest capacity for which ``shards`` bins suffice."""
    low = max([*sizes, -(-sum(sizes) // shards)], default=0)
    high = low + max(sizes, default=0)
    while low < high:
        middle = (low + high) // 2
        if max(best_fit_decreasing(sizes, middle), default=0) < shards:
            high = middle
        else:
            low = middle + 1
    return best_fit_decreasing(sizes, low)


def assign_shards(docs: DataFrame, shards: int = 16, text_col: str = "text") -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, and drop the text.

    A row's size is the UTF-8 length of its text plus 1.  Rows with equal texts
    share a shard, unless together they exceed a shard's fair share; such a
    group is dealt out in pieces.  ``slot`` numbers a shard's rows from 0
    without gaps.  ``shard``, ``slot``, ``size`` and ``text_crc32`` (unsigned,
    of the UTF-8 bytes) replace columns of the same names.  NULL counts as the
    empty text.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    own = [c for c in docs.columns if c not in (text_col, "size", "text_crc32", "shard", "slot")]
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in own)).alias("_own"),
        (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("_a"), F.xxhash64(F.lit(1), text).alias("_b"),
        F.monotonically_increasing_id().alias("_row")).checkpoint()

    groups = rows.groupBy("_a", "_b").agg(F.sum("size").alias("_sum"))
    share = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    large = groups.where(F.col("_sum") > share / GRAIN).select(
        "_a", "_b", F.when(F.col("_sum") > share, F.ceil(F.col("_sum") * 64 / share)).otherwise(1).alias("_pieces"))
    # At most shards * GRAIN groups are larger than a share over GRAIN.
    piece = F.pmod(F.xxhash64("_row"), F.col("_pieces"))
    item = F.when(F.col("_pieces").isNull(), F.pmod("_a", F.lit(BUNDLES))).otherwise(F.xxhash64("_a", "_b", piece))
    items = rows.join(F.broadcast(large), ["_a", "_b"], "left").withColumn("_item", item).drop("_a", "_b", "_pieces")

    packed = sorted((r["_item"], r["_sum"]) for r in items.groupBy("_item").agg(F.sum("size").alias("_sum")).collect())
    bins = pack_evenly([size for _, size in packed], shards)
    plan = docs.sparkSession.createDataFrame(
        [(key, shard) for (key, _), shard in zip(packed, bins)], "_item long, shard int")
    return _numbered(items.join(F.broadcast(plan), "_item").drop("_item"), own)


def _numbered(rows: DataFrame, own: list[str]) -> DataFrame:
    """Number each shard's rows, block by block, so that no task holds a whole shard."""
    from pyspark.sql import Window

    rows = rows.withColumn("_block", F.floor(F.col("_row") / BLOCK_ROWS))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "_block").count().select(
        "shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_row"))
    return (rows.withColumn("_place", place).join(offsets, ["shard", "_block"])
            .select(*(F.col("_own").getField(c).alias(c) for c in own), "size", "text_crc32", "shard",
                    (F.col("_offset") + F.col("_place") - 1).alias("slot")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of 16 shards whose sizes are nearly equal."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
