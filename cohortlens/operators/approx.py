"""One-pass approximate aggregates for very large line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of a sketch's registers: about 1.6% standard error at 12.
DISTINCT_REGISTERS = 12
# Accuracy of the Greenwald-Khanna quantile sketch: rank error <= n / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_codes(procedures: DataFrame, registers: int = DISTINCT_REGISTERS) -> DataFrame:
    """Estimated distinct codes per physician with a HyperLogLog sketch.

    Sketches are merged map-side.  They begin as short lists of codes and grow
    with the set, so the many physicians with few codes cost little and are
    counted exactly.
    """
    return procedures.groupBy("npi").agg(F.coalesce(F.hll_sketch_estimate(
        F.hll_sketch_agg("hcpcs_code", registers)), F.lit(0)).cast("long").alias("codes_estimate"))


def approx_service_quantiles(procedures: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of services per line for each code.

    ``percentile_approx`` returns actual values of the column with rank
    error at most n / accuracy, from a mergeable per-code sketch.
    """
    q = F.percentile_approx("line_srvc_cnt", [0.5, 0.9, 0.99], accuracy)
    return (procedures.groupBy("hcpcs_code").agg(q.alias("q"))
            .select("hcpcs_code", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_hitter_codes(procedures: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Codes carrying at least ``share`` of all lines, with their shares.

    Counting per code is a partially aggregated pass over the lines whose
    result has one row per code, so the shares are exact.
    """
    counts = procedures.groupBy("hcpcs_code").agg(F.count(F.lit(1)).alias("n"))
    total = procedures.select(F.count(F.lit(1))).scalar()
    return (counts.withColumn("share_estimate", F.col("n") / total)
            .filter(F.col("share_estimate") >= share)
            .select("hcpcs_code", "share_estimate"))


APPROX_HEAVY_HITTER_CODES_SQL = """
SELECT hcpcs_code, count(*) / (SELECT count(*) FROM provider_procedures) AS share_estimate
FROM provider_procedures GROUP BY hcpcs_code
HAVING count(*) / (SELECT count(*) FROM provider_procedures) >= 0.01
"""
