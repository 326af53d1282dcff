"""What is moved between tasks grows no faster than the billed lines."""

from __future__ import annotations

import re

import pytest

from cohortlens.operators import aggregates, profiles, quality, similarity, tfidf


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_specialties_are_compared_where_a_physician_s_sums_are(spark):
    rows = [(1, "A", 3.0), (1, "B", 4.0), (2, "A", 1.0), (3, "B", 2.0), (4, "C", 5.0)]
    pairs = spark.createDataFrame(rows, "npi long, hcpcs_code string, services double")
    physicians = spark.createDataFrame([(1, None), (2, "X"), (3, "Y"), (4, None)], "npi long, specialty string")
    found = similarity.specialty_centroid_similarity(pairs, physicians)
    assert {(r["npi"], r["specialty"], round(r["similarity"], 9), r["rank"]) for r in found.collect()} == {
        (1, "X", 0.6, 2), (1, "Y", 0.8, 1), (2, "X", 1.0, 1), (2, "Y", 0.0, 2),
        (3, "X", 0.0, 2), (3, "Y", 1.0, 1), (4, "X", 0.0, 1), (4, "Y", 0.0, 1)}
    assert "specialty" not in "".join(line for line in plan_of(found).splitlines() if "Exchange hashpartitioning" in line)


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(
        [(n, "1" * 5, "O", 2.0, 1.0, None) for n in range(20)],
        "npi long, hcpcs_code string, place_of_service string, line_srvc_cnt double, bene_unique_cnt double, received_at timestamp")


def test_term_profiles_shuffle_pair_sums_and_not_terms(spark, lines):
    weights = spark.createDataFrame([("11111", "heart", 0.6), ("11111", "scan", 0.8)], "hcpcs_code string, term string, weight double")
    found = tfidf.physician_term_profiles(lines, weights)
    assert found.count() == 40
    assert "hashpartitioning(npi" in plan_of(found)
    assert not re.search(r"hashpartitioning\([^)]*term", plan_of(found))


def test_cohort_centroids_sum_members_before_terms(spark, lines):
    weights = spark.createDataFrame([("11111", "heart", 0.6), ("11111", "scan", 0.8)], "hcpcs_code string, term string, weight double")
    found = tfidf.cohort_term_centroids(lines, weights, weights.select("term"), lines.select("npi").distinct())
    assert {(r["term"], round(r["tot"], 9), round(r["avg"], 9), round(r["pat"], 9)) for r in found.collect()} == {
        ("heart", 1.2, 1.2, 0.6), ("scan", 1.6, 1.6, 0.8)}
    assert not re.search(r"keys=\[npi#\d+L, term", plan_of(found))


@pytest.mark.parametrize("job", ["top_codes_per_specialty", "code_usage_profile", "repair_procedures"])
def test_larger_tables_are_dealt_to_more_tasks(spark, lines, monkeypatch, job):
    monkeypatch.setattr(aggregates, "PARTITION_ROWS", 1)
    physicians = spark.createDataFrame([(1, "X")], "npi long, specialty string")
    codes = spark.createDataFrame([("11111", "heart scan")], "hcpcs_code string, description string")
    found = (quality.repair_procedures(lines, codes) if job == "repair_procedures"
             else getattr(profiles, job)(physicians, lines, codes))
    assert re.search(r"hashpartitioning\(npi#\d+L, 21\)", plan_of(found))
