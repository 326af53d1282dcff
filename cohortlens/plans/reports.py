"""Jobs for data quality, descriptive profiles and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import approx, profiles, quality
from cohortlens.session import checkpoint_dir, scratch_path
from cohortlens.sources import load_tables


def validate_provider_procedures(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rule counts for billed lines; clean and quarantined lines are written
    as Parquet under ``out_dir`` (``clean`` and ``quarantine``)."""
    checkpoint_dir(spark)
    t = load_tables(spark, data_dir)
    checks = quality.procedure_line_checks(t.procedures, t.physicians, t.procedure_codes).checkpoint(eager=True)
    report, clean, quarantine = quality.validate_procedures(checks)
    target = out_dir or scratch_path(spark, "procedure-validation")
    clean.write.mode("errorifexists").parquet(f"{target}/clean")
    quarantine.write.mode("errorifexists").parquet(f"{target}/quarantine")
    return report


def validate_provider_drugs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    checkpoint_dir(spark)
    t = load_tables(spark, data_dir)
    checks = quality.drug_line_checks(t.drugs, t.physicians).checkpoint(eager=True)
    report, clean, quarantine = quality.validate_drugs(checks)
    target = out_dir or scratch_path(spark, "drug-validation")
    clean.write.mode("errorifexists").parquet(f"{target}/clean")
    quarantine.write.mode("errorifexists").parquet(f"{target}/quarantine")
    return report


def unknown_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return quality.unknown_code_report(t.procedures, t.procedure_codes)


def orphan_npi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return quality.orphan_npi_report(t.procedures, t.drugs, t.physicians)


def specialty_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.specialty_label_variants(load_tables(spark, data_dir).physicians)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_report(load_tables(spark, data_dir).procedures)


def physician_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return profiles.physician_activity_summary(t.physicians, t.procedures, t.drugs, t.procedure_codes)


def top_codes_per_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return profiles.top_codes_per_specialty(t.physicians, t.procedures, t.procedure_codes)


def code_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return profiles.code_usage_profile(t.physicians, t.procedures, t.procedure_codes)


def drug_usage_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return profiles.drug_usage_by_specialty(t.physicians, t.drugs)


def approx_distinct_codes_per_physician(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_codes(load_tables(spark, data_dir).procedures)


def approx_service_quantiles_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_service_quantiles(load_tables(spark, data_dir).procedures)


def approx_heavy_hitter_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitter_codes(load_tables(spark, data_dir).procedures)


def place_of_service_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return profiles.place_of_service_mix(t.physicians, t.procedures)


def place_of_service_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return profiles.place_of_service_by_specialty(t.physicians, t.procedures)


def repair_provider_procedures(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the billed lines with their codes restored and without copies, for jobs that count lines."""
    t = load_tables(spark, data_dir)
    target = out_dir or scratch_path(spark, "repaired-procedures")
    quality.repair_procedures(t.procedures, t.procedure_codes).write.parquet(target)
    return spark.read.parquet(target)
