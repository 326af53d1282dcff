"""Repeatable train/test assignments driven by per-npi md5 hashes.

Every assignment depends only on npi values and labels: rows are ranked by
``md5('<seed>:<purpose>:<npi>')`` (ties by npi) with the bucketed ranking of
``hash_rank``, so no class or split is sorted inside a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import hash_key
from cohortlens.operators.ranking import hash_rank

SEED = 25
TEST_SHARE = 0.1
N_SPLITS = 3
N_FOLDS = 3


def _test_size(entities: DataFrame, share: float):
    n = entities.select(F.count(F.lit(1))).scalar()
    return n, F.ceil(n * F.lit(share))


def holdout_split(entities: DataFrame, share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Unstratified holdout: the ``ceil(share * n)`` lowest hashes are test."""
    _, t = _test_size(entities, share)
    hashed = entities.select("npi", hash_key(seed, "holdout", F.col("npi")).alias("_h"))
    return hash_rank(hashed, "_h", "npi").select("npi", (F.col("rank") < t).alias("is_test"))


def stratified_shuffle_split(entities: DataFrame, n_splits: int = N_SPLITS,
                             share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """``n_splits`` independent stratified test sets of ``ceil(share * n)`` rows.

    Class quotas are ``floor(t * n_c / n)``; the unit left over (at most one
    with two classes) goes to the class with the larger remainder, ties to
    the positive class.  Within a class the lowest hashes of
    ``'<seed>:split:<s>:<npi>'`` are test.  Test sets of different splits may
    overlap.
    """
    n, t = _test_size(entities, share)
    n_pos = entities.select(F.count_if(F.col("label") == 1.0)).scalar()
    n_neg = n - n_pos
    q_pos, r_pos = F.floor(t * n_pos / n), (t * n_pos) % n
    q_neg, r_neg = F.floor(t * n_neg / n), (t * n_neg) % n
    left = t - q_pos - q_neg
    quota_pos = q_pos + F.when((left > 0) & (r_pos >= r_neg), 1).otherwise(0)
    quota_neg = q_neg + F.when((left > 0) & (r_pos < r_neg), 1).otherwise(0)
    per_split = entities.select(
        "npi", "label", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))).alias("split"))
    hashed = per_split.withColumn("_h", F.md5(F.concat(
        F.lit(f"{seed}:split:"), F.col("split").cast("string"), F.lit(":"), F.col("npi").cast("string"))))
    ranked = hash_rank(hashed, "_h", "npi", ["split", "label"])
    quota = F.when(F.col("label") == 1.0, quota_pos).otherwise(quota_neg)
    return ranked.select("npi", F.col("split").cast("int").alias("split"),
                         (F.col("rank") < quota).alias("is_test"))


def stratified_kfold(entities: DataFrame, k: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """Disjoint stratified folds: the hash rank within each class, modulo k."""
    hashed = entities.select("npi", "label", hash_key(seed, "kfold", F.col("npi")).alias("_h"))
    return (hash_rank(hashed, "_h", "npi", ["label"])
            .select("npi", (F.col("rank") % k).cast("int").alias("fold")))


def _entities_sql() -> str:
    from cohortlens.operators.labels import _LABELS_CTE

    return _LABELS_CTE + """,
ent AS (
  SELECT npi, CASE WHEN target THEN 1.0 ELSE 0.0 END AS label FROM sample
  WHERE npi IN (SELECT npi FROM provider_procedures p
                WHERE p.npi IN (SELECT npi FROM sample)
                  AND p.hcpcs_code IN (SELECT hcpcs_code FROM procedure_codes))
)
"""


HOLDOUT_SPLIT_SQL = "WITH " + _entities_sql() + """
SELECT npi, (row_number() OVER (ORDER BY md5('25:holdout:' || CAST(npi AS VARCHAR)), npi) - 1)
            < ceil(0.1 * (SELECT count(*) FROM ent)) AS is_test
FROM ent
"""

STRATIFIED_SHUFFLE_SPLIT_SQL = "WITH " + _entities_sql() + """,
c AS (
  SELECT count(*) AS n, count_if(label = 1.0) AS np, count_if(label = 0.0) AS nn,
         CAST(ceil(0.1 * count(*)) AS BIGINT) AS t
  FROM ent
),
q AS (
  SELECT t, (t * np) // n AS qp, (t * nn) // n AS qn, (t * np) % n AS rp, (t * nn) % n AS rn FROM c
),
quota AS (
  SELECT qp + CASE WHEN t - qp - qn > 0 AND rp >= rn THEN 1 ELSE 0 END AS quota_pos,
         qn + CASE WHEN t - qp - qn > 0 AND rp < rn THEN 1 ELSE 0 END AS quota_neg
  FROM q
),
s AS (SELECT * FROM ent CROSS JOIN (SELECT unnest([0, 1, 2]) AS split)),
r AS (
  SELECT npi, label, split,
         row_number() OVER (PARTITION BY split, label
                            ORDER BY md5('25:split:' || CAST(split AS VARCHAR) || ':' || CAST(npi AS VARCHAR)), npi) - 1 AS rk
  FROM s
)
SELECT npi, CAST(split AS INTEGER) AS split,
       rk < CASE WHEN label = 1.0 THEN quota_pos ELSE quota_neg END AS is_test
FROM r CROSS JOIN quota
"""

STRATIFIED_KFOLD_SQL = "WITH " + _entities_sql() + """
SELECT npi, CAST((row_number() OVER (PARTITION BY label
                  ORDER BY md5('25:kfold:' || CAST(npi AS VARCHAR)), npi) - 1) % 3 AS INTEGER) AS fold
FROM ent
"""
