"""Jobs over labels, sampling, pair sums, totals and drug statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import aggregates as agg
from cohortlens.operators import labels as lab
from cohortlens.operators import peers
from cohortlens.operators import similarity as sim
from cohortlens.session import checkpoint_dir
from cohortlens.sources import load_tables


def binary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.binary_label(load_tables(spark, data_dir).physicians)


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.undersample(lab.binary_label(load_tables(spark, data_dir).physicians))


def class_census(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = lab.binary_label(load_tables(spark, data_dir).physicians)
    return lab.class_census(labels, lab.undersample(labels))


def sampled_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return lab.restrict_to(t.procedures, lab.undersample(lab.binary_label(t.physicians)))


def sampled_drug_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return lab.restrict_to(t.drugs, lab.undersample(lab.binary_label(t.physicians)))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return lab.restrict_to(t.procedures, lab.positive_npis(lab.binary_label(t.physicians)))


def procedure_pair_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.procedure_pair_sums(load_tables(spark, data_dir).procedures)


def code_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.code_interaction(agg.procedure_pair_sums(load_tables(spark, data_dir).procedures))


def drug_pair_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.drug_pair_sums(load_tables(spark, data_dir).drugs)


def physician_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.physician_totals(load_tables(spark, data_dir).procedures)


def drug_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.drug_distinct_counts(load_tables(spark, data_dir).drugs)


def generic_share_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.generic_share_stats(load_tables(spark, data_dir).drugs)


def stored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services and patients per (npi, code), written once: sums, norms and cohort sizes all read these."""
    checkpoint_dir(spark)
    return agg.procedure_pair_sums(load_tables(spark, data_dir).procedures).checkpoint()


def _stored_drug_pairs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Claims per (npi, generic name), and the same with those of lines without a name."""
    checkpoint_dir(spark)
    every = agg.drug_pair_sums(load_tables(spark, data_dir).drugs, named_only=False).checkpoint()
    return every.filter(F.col("generic_name").isNotNull()), every


def _cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.positive_npis(lab.binary_label(load_tables(spark, data_dir).physicians))


def cohort_code_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.cohort_code_centroid(stored_pairs(spark, data_dir), _cohort(spark, data_dir))


def activity_cosines(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = stored_pairs(spark, data_dir)
    return sim.activity_cosines(pairs, sim.cohort_code_centroid(pairs, _cohort(spark, data_dir)).checkpoint())


def leave_one_out_activity_cosines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.leave_one_out_activity_cosines(stored_pairs(spark, data_dir), _cohort(spark, data_dir))


def cohort_drug_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, every = _stored_drug_pairs(spark, data_dir)
    return sim.cohort_drug_centroid(pairs, every, _cohort(spark, data_dir))


def claims_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, every = _stored_drug_pairs(spark, data_dir)
    centroid = sim.cohort_drug_centroid(pairs, every, _cohort(spark, data_dir)).checkpoint()
    return sim.claims_cosine(pairs, centroid, every)


def specialty_centroid_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.specialty_centroid_similarity(stored_pairs(spark, data_dir), load_tables(spark, data_dir).physicians)


def physician_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten physicians whose billed services resemble each physician's most."""
    return peers.physician_peers(stored_pairs(spark, data_dir))


def activity_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    from cohortlens.operators import pivots

    return pivots.activity_pivot(agg.procedure_pair_sums(load_tables(spark, data_dir).procedures))


def claims_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    from cohortlens.operators import pivots

    return pivots.claims_pivot(agg.drug_pair_sums(load_tables(spark, data_dir).drugs))
