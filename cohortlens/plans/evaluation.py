"""Rule-based evaluation jobs and centroids built from training positives."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import evaluation as ev
from cohortlens.operators import labels as lab
from cohortlens.operators import matrix as mx
from cohortlens.operators import splits as sp
from cohortlens.plans.basics import activity_cosines
from cohortlens.plans.matrix import feature_set, sampled_feature_inputs
from cohortlens.sources import load_tables

RULE_THRESHOLD = 0.5


def _rule_scored(spark: SparkSession, data_dir: str, threshold: float) -> DataFrame:
    """Physicians with activity, actual label and the cosine-threshold rule."""
    labels = lab.binary_label(load_tables(spark, data_dir).physicians)
    cos = activity_cosines(spark, data_dir)
    return cos.join(labels, "npi").select(
        "npi", F.col("target").alias("actual"), (F.col("cos_proc_serv") >= threshold).alias("predicted"))


def classification_metrics(spark: SparkSession, data_dir: str, threshold: float = RULE_THRESHOLD) -> DataFrame:
    return ev.classification_metrics(_rule_scored(spark, data_dir, threshold))


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = RULE_THRESHOLD) -> DataFrame:
    return ev.confusion_matrix(_rule_scored(spark, data_dir, threshold))


def cv_summary(spark: SparkSession, data_dir: str, threshold: float = RULE_THRESHOLD) -> DataFrame:
    """Recall of the cosine rule on each stratified test set, summarised."""
    inp = feature_set(spark, data_dir)
    splits = sp.stratified_shuffle_split(inp.entities)
    cos = (inp.matrix.filter(F.col("feature") == "cos_proc_serv")
           .select("npi", F.col("value").alias("cos")))
    tests = (splits.filter(F.col("is_test")).join(inp.entities, "npi").join(cos, "npi", "left")
             .select("split", (F.col("label") == 1.0).alias("actual"),
                     (F.coalesce(F.col("cos"), F.lit(0.0)) >= threshold).alias("predicted")))
    per_split = ev.recall_by_group(tests, "split")
    return ev.score_summary(per_split, "recall", "recall")


def _holdout_cosines(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    """Cosines of all matrix physicians with centroids of the holdout's training positives."""
    inp = sampled_feature_inputs(spark, data_dir)
    cohort = training_positives(inp.entities, sp.holdout_split(inp.entities))
    return mx.cosine_features(inp, mx.fit_centroids(replace(inp, cohort=cohort))).select("npi", *names)


def training_positives(entities: DataFrame, split: DataFrame) -> DataFrame:
    """The npis of the positive class among a split's training rows."""
    return entities.filter(F.col("label") == 1.0).join(split.filter(~F.col("is_test")), "npi", "left_semi").select("npi")


def training_cohort_cosines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity and claims cosines with centroids of training positives only."""
    return _holdout_cosines(spark, data_dir, mx.ACTIVITY_FEATURES + mx.CLAIMS_COSINE_FEATURES)


def training_cohort_text_cosines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text cosines with term centroids of training positives only."""
    return _holdout_cosines(spark, data_dir, mx.TEXT_FEATURES)
