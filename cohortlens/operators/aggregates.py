"""Per-physician and per-(physician, item) sums and counts.

All of these are hash aggregations: Spark combines rows map-side before the
shuffle, so a physician or code holding a large share of the lines costs one
partial row per input partition, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import safe_ratio

# Lines, or sums of a physician and an item, that one task groups or sorts in memory.
PARTITION_ROWS = 200_000


def by_physician(lines: DataFrame) -> DataFrame:
    """The same rows with each physician's in one partition, and more partitions the more rows there are.

    Grouping by physician, and by anything together with physician, needs no
    further shuffle then, and the memory of a task doesn't grow with the table.
    """
    least = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(max(least, 1 + lines.count() // PARTITION_ROWS), "npi")


def procedure_pair_stats(procedures: DataFrame) -> DataFrame:
    """Per (npi, hcpcs_code): services, patients, the sum of per-line
    services/patients ratios and the number of lines.

    Every procedure feature -- activity vectors, term profiles, cohort term
    centroids and totals -- is a function of these four sums, so one
    aggregation of the line table feeds them all.
    """
    return procedures.groupBy("npi", "hcpcs_code").agg(
        F.sum("line_srvc_cnt").alias("services"),
        F.coalesce(F.sum("bene_unique_cnt"), F.lit(0.0)).alias("patients"),
        F.sum(safe_ratio("line_srvc_cnt", "bene_unique_cnt")).alias("ratio_sum"),
        F.count(F.lit(1)).alias("lines"),
    )


def procedure_pair_sums(procedures: DataFrame) -> DataFrame:
    """Services and patients summed per (npi, hcpcs_code); codes as exact text."""
    return procedures.groupBy("npi", "hcpcs_code").agg(
        F.sum("line_srvc_cnt").alias("services"),
        F.coalesce(F.sum("bene_unique_cnt"), F.lit(0.0)).alias("patients"),
    )


PROCEDURE_PAIR_SUMS_SQL = """
SELECT npi, hcpcs_code, sum(line_srvc_cnt) AS services,
       coalesce(sum(bene_unique_cnt), 0) AS patients
FROM provider_procedures GROUP BY npi, hcpcs_code
"""


def code_interaction(pair_sums: DataFrame) -> DataFrame:
    """Summed services times summed patients per (npi, code): a product of sums."""
    return pair_sums.select("npi", "hcpcs_code",
                            (F.col("services") * F.col("patients")).alias("interaction"))


CODE_INTERACTION_SQL = """
SELECT npi, hcpcs_code, sum(line_srvc_cnt) * coalesce(sum(bene_unique_cnt), 0) AS interaction
FROM provider_procedures GROUP BY npi, hcpcs_code
"""


def drug_pair_sums(drugs: DataFrame, named_only: bool = True) -> DataFrame:
    """Claims summed per (npi, generic_name); lines without a generic name drop out if ``named_only``."""
    named = drugs.filter(F.col("generic_name").isNotNull()) if named_only else drugs
    return (named.groupBy("npi", "generic_name")
            .agg(F.coalesce(F.sum("total_claim_count"), F.lit(0.0)).alias("claims")))


DRUG_PAIR_SUMS_SQL = """
SELECT npi, generic_name, coalesce(sum(total_claim_count), 0) AS claims
FROM provider_drugs WHERE generic_name IS NOT NULL GROUP BY npi, generic_name
"""


def physician_totals(procedures: DataFrame) -> DataFrame:
    """Services, patients and the ratio of the sums per npi (0 when no patients)."""
    sums = procedures.groupBy("npi").agg(
        F.sum("line_srvc_cnt").alias("services"),
        F.coalesce(F.sum("bene_unique_cnt"), F.lit(0.0)).alias("patients"),
    )
    return sums.withColumn("services_per_patient", safe_ratio("services", "patients"))


def physician_totals_from_pairs(pairs: DataFrame) -> DataFrame:
    """The same totals summed from per-(npi, code) sums: exact, one pass less."""
    sums = pairs.groupBy("npi").agg(F.sum("services").alias("services"),
                                    F.sum("patients").alias("patients"))
    return sums.withColumn("services_per_patient", safe_ratio("services", "patients"))


PHYSICIAN_TOTALS_SQL = """
SELECT npi, services, patients,
       CASE WHEN patients <> 0 THEN services / patients ELSE 0 END AS services_per_patient
FROM (SELECT npi, sum(line_srvc_cnt) AS services,
             coalesce(sum(bene_unique_cnt), 0) AS patients
      FROM provider_procedures GROUP BY npi)
"""


def drug_distinct_counts(drugs: DataFrame) -> DataFrame:
    """Distinct claim-count values, prescribed names and generic names per npi."""
    return drugs.groupBy("npi").agg(
        F.count_distinct("total_claim_count").alias("n_claim_values"),
        F.count_distinct("drug_name").alias("n_brands"),
        F.count_distinct("generic_name").alias("n_generics"),
    )


DRUG_DISTINCT_COUNTS_SQL = """
SELECT npi, count(DISTINCT total_claim_count) AS n_claim_values,
       count(DISTINCT drug_name) AS n_brands, count(DISTINCT generic_name) AS n_generics
FROM provider_drugs GROUP BY npi
"""


def generic_share_stats(drugs: DataFrame) -> DataFrame:
    """Sums and means of claims, of the generic flag and of generic claims.

    A line is generic when its prescribed name equals the generic name
    exactly; a NULL on either side is not generic.  ``is_generic_mean`` is a
    share of lines, not of claims.
    """
    is_generic = F.coalesce(F.col("drug_name") == F.col("generic_name"), F.lit(False))
    flag = is_generic.cast("double")
    generic_claims = F.when(is_generic, F.col("total_claim_count")).otherwise(
        F.when(F.col("total_claim_count").isNotNull(), F.lit(0.0)))
    return drugs.groupBy("npi").agg(
        F.coalesce(F.sum("total_claim_count"), F.lit(0.0)).alias("claims_sum"),
        F.avg("total_claim_count").alias("claims_mean"),
        F.sum(flag).alias("is_generic_sum"),
        F.avg(flag).alias("is_generic_mean"),
        F.coalesce(F.sum(generic_claims), F.lit(0.0)).alias("generic_claims_sum"),
        F.avg(generic_claims).alias("generic_claims_mean"),
    )


GENERIC_SHARE_STATS_SQL = """
WITH l AS (
  SELECT npi, total_claim_count AS c,
         CASE WHEN coalesce(drug_name = generic_name, false) THEN 1.0 ELSE 0.0 END AS g
  FROM provider_drugs
)
SELECT npi, coalesce(sum(c), 0) AS claims_sum, avg(c) AS claims_mean,
       sum(g) AS is_generic_sum, avg(g) AS is_generic_mean,
       coalesce(sum(g * c), 0) AS generic_claims_sum, avg(g * c) AS generic_claims_mean
FROM l GROUP BY npi
"""
