"""Small cases with results worked out by hand."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cohortlens.functions.columns import npi_check_digit_ok
from cohortlens.operators import approx, matrix, quality, similarity


def test_numbers_that_are_not_npis_fail_the_check(spark):
    rows = spark.createDataFrame([(1234567893,), (1234567890,), (123,), (-1234567893,), (123456789312,), (None,)], "npi long")
    assert [r[0] for r in rows.select(npi_check_digit_ok("npi")).collect()] == [True] + [False] * 5


def test_left_out_member_may_dominate_the_cohort(spark):
    # One member bills a hundred million times what the other two do.
    rows = [(1, "A", 1e8, 1.0), (1, "B", 2e8, 1.0), (1, "C", 2e8, 1.0), (2, "A", 3.0, 1.0), (2, "B", 4.0, 1.0), (3, "C", 1.0, 1.0)]
    sums = spark.createDataFrame(rows, "npi long, hcpcs_code string, services double, patients double")
    cohort = spark.createDataFrame([(1,), (2,), (3,)], "npi long")
    found = {r["npi"]: r["cos_proc_serv"] for r in similarity.leave_one_out_activity_cosines(sums, cohort).collect()}
    assert math.isclose(found[1], (3 * 1 + 4 * 2 + 1 * 2) / (3 * math.sqrt(26)), rel_tol=1e-6)


def test_quarantined_lines_name_every_broken_rule(spark):
    lines = spark.createDataFrame([(1, False, True, 2), (2, True, True, 1), (3, False, False, 1)],
                                  "npi long, unknown_code boolean, missing_patients boolean, copies long")
    clean, bad = quality._split(lines, ["npi"], ["unknown_code"], ["missing_patients"])
    assert sorted(r["npi"] for r in clean.collect()) == [1, 3]
    assert {(r["npi"], *r["rules"]) for r in bad.collect()} == {
        (1, "missing_patients", "repeated_line"), (2, "unknown_code", "missing_patients")}


def test_exported_names_keep_their_outer_spaces(spark, scratch):
    cells = spark.createDataFrame([(1, " claims_X ", 2.0)], "npi long, feature string, value double")
    path, _ = matrix.export_feature_csv(cells, spark.createDataFrame([(1, 1)], "npi long, label int"), f"{scratch}/out")
    back = spark.read.option("header", True).schema(matrix.FEATURES_CSV_SCHEMA).csv(path)
    assert [tuple(r) for r in back.collect()] == [(1, " claims_X ", 2.0)]


def test_distinct_code_estimates_stay_within_their_bounds(spark, medium_dir):
    lines = spark.read.parquet(f"{medium_dir}/provider_procedures.parquet")
    exact = lines.groupBy("npi").agg(F.count_distinct("hcpcs_code").alias("n"))
    both = approx.approx_distinct_codes(lines).join(exact, "npi", "full")
    off = F.abs(F.col("codes_estimate") - F.col("n"))
    assert both.where((F.col("n") < 100) & (off > 1) | off.isNull()).isEmpty()
    assert both.agg(F.avg((off <= 0.05 * F.col("n")).cast("int"))).first()[0] >= 0.95
