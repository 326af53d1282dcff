"""Exact ranks by a repeatable hash without a single-task window.

A plain ``row_number()`` over ``Window.partitionBy(class)`` sorts each class
in one task.  Instead rows are bucketed by the first hex characters of their
hash, ranked inside each bucket (many small parallel sorts), and shifted by
the running count of the buckets before them.  The bucket-count table has at
most ``16 ** prefix_chars`` rows per group, a bound fixed by construction, so
it is safe to broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hash_rank(df: DataFrame, hash_col: str, tie_col: str, by: list[str] | None = None,
              prefix_chars: int = 3, rank_col: str = "rank") -> DataFrame:
    """Add the 0-based rank of each row within ``by`` ordered by (hash, tie).

    ``hash_col`` must hold lower-case hex digests so that the prefix order
    agrees with the full order.  Columns in ``by`` must not be NULL.
    """
    by = list(by or [])
    bucketed = df.withColumn("_bucket", F.substring(F.col(hash_col), 1, prefix_chars))
    counts = bucketed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*by).orderBy("_bucket") if by else Window.orderBy("_bucket")
    offsets = counts.select(*by, "_bucket", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    within = Window.partitionBy(*by, "_bucket").orderBy(hash_col, tie_col)
    return (bucketed.join(F.broadcast(offsets), [*by, "_bucket"])
            .withColumn(rank_col, F.col("_offset") + F.row_number().over(within) - 1)
            .drop("_bucket", "_offset"))
