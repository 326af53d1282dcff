"""Labels, class counts, rebalancing and the semi-joins that use them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import hash_key
from cohortlens.operators.ranking import hash_rank

POSITIVE_SPECIALTY = "Cardiology"
SAMPLE_RATIO = 0.5
SEED = 25


def binary_label(physicians: DataFrame, positive: str = POSITIVE_SPECIALTY) -> DataFrame:
    """One row per distinct npi; ``target`` is an exact, case-sensitive match.

    A NULL specialty is negative, never NULL.  Repeated physician lines
    collapse into one row.
    """
    is_positive = F.coalesce(F.col("specialty") == F.lit(positive), F.lit(False))
    return physicians.groupBy("npi").agg(F.bool_or(is_positive).alias("target"))


BINARY_LABEL_SQL = """
SELECT npi, bool_or(coalesce(specialty = 'Cardiology', false)) AS target
FROM physicians GROUP BY npi
"""


def positive_npis(labels: DataFrame) -> DataFrame:
    return labels.filter(F.col("target")).select("npi")


def undersample(labels: DataFrame, ratio: float = SAMPLE_RATIO, seed: int = SEED) -> DataFrame:
    """Keep every positive and ``floor(positives / ratio)`` negatives.

    The negatives kept are those with the smallest ``md5('<seed>:sample:<npi>')``
    (ties by npi), so the sample depends only on npi values and labels.  When
    there are no more negatives than the quota, all are kept.
    """
    positives = labels.select(F.count_if(F.col("target"))).scalar()
    quota = F.floor(positives / F.lit(ratio))
    negatives = (labels.filter(~F.col("target"))
                 .withColumn("_h", hash_key(seed, "sample", F.col("npi"))))
    kept = (hash_rank(negatives, "_h", "npi")
            .filter(F.col("rank") < quota)
            .select("npi", "target"))
    return labels.filter(F.col("target")).select("npi", "target").unionByName(kept)


_LABELS_CTE = """
labels AS (
  SELECT npi, bool_or(coalesce(specialty = 'Cardiology', false)) AS target
  FROM physicians GROUP BY npi
),
negatives AS (
  SELECT npi, row_number() OVER (ORDER BY md5('25:sample:' || CAST(npi AS VARCHAR)), npi) - 1 AS r
  FROM labels WHERE NOT target
),
sample AS (
  SELECT npi, target FROM labels WHERE target
  UNION ALL
  SELECT npi, false FROM negatives
  WHERE r < floor((SELECT count(*) FROM labels WHERE target) / 0.5)
)
"""

UNDERSAMPLE_SQL = "WITH " + _LABELS_CTE + "SELECT npi, target FROM sample"


def class_census(labels: DataFrame, sample: DataFrame) -> DataFrame:
    """One row: positives, physicians and the rebalanced sample size."""
    sampled = sample.select(F.count(F.lit(1))).scalar()
    return labels.agg(
        F.count_if(F.col("target")).alias("positives"),
        F.count(F.lit(1)).alias("physicians"),
    ).withColumn("sampled", sampled.cast("long"))


CLASS_CENSUS_SQL = "WITH " + _LABELS_CTE + """
SELECT (SELECT count(*) FROM labels WHERE target) AS positives,
       (SELECT count(*) FROM labels) AS physicians,
       (SELECT count(*) FROM sample) AS sampled
"""


def restrict_to(facts: DataFrame, keep: DataFrame, key: str = "npi") -> DataFrame:
    """Lines of ``facts`` whose key occurs in ``keep``; never multiplies rows.

    A left semi join: adaptive execution broadcasts ``keep`` when its runtime
    size is small and splits skewed fact partitions otherwise.
    """
    return facts.join(keep.select(key), key, "left_semi")


SAMPLED_ACTIVITY_SQL = "WITH " + _LABELS_CTE + """
SELECT p.* FROM provider_procedures p WHERE p.npi IN (SELECT npi FROM sample)
"""

SAMPLED_DRUG_CLAIMS_SQL = "WITH " + _LABELS_CTE + """
SELECT d.* FROM provider_drugs d WHERE d.npi IN (SELECT npi FROM sample)
"""

COHORT_ACTIVITY_SQL = """
SELECT p.* FROM provider_procedures p
WHERE p.npi IN (SELECT npi FROM physicians WHERE specialty = 'Cardiology')
"""
