"""A six-physician fixture with hand-computed values for every scalar feature.

All rows here are made up for the test.  They cover a repeated (physician,
code) pair, a code with a leading zero, a positive without prescriptions, a
drug the cohort never prescribes, case-sensitive labels, an all-zero text
vector, an unknown code and a prescriber without billed lines.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import aggregates as agg
from cohortlens.operators import labels as lab
from cohortlens.operators import matrix as mx
from cohortlens.operators import similarity as sim
from cohortlens.operators import tfidf
from cohortlens.sources import SCHEMAS

T0 = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def fixture(spark):
    physicians = spark.createDataFrame(
        [(101, "Cardiology"), (102, "Cardiology"), (103, "Dermatology"),
         (104, "cardiology"), (105, None), (106, "Oncology")], SCHEMAS["physicians"])
    codes = spark.createDataFrame(
        [("00100", "Heart scan, heart"), ("93000", "Heart test (a)"), ("93010", "heart-scan test"),
         ("G0008", "Skin scan test"), ("99213", "Office visit")], SCHEMAS["procedure_codes"])
    procedures = spark.createDataFrame(
        [(101, "00100", "O", 10.0, 5.0, T0), (101, "93000", "O", 4.0, 4.0, T0),
         (101, "93000", "F", 2.0, 1.0, T0), (102, "93010", "O", 6.0, 2.0, T0),
         (102, "99213", "O", 3.0, 3.0, T0), (103, "G0008", "O", 8.0, 4.0, T0),
         (103, "93000", "O", 1.0, 1.0, T0), (104, "99213", "O", 5.0, 5.0, T0),
         (105, "ZZZZZ", "O", 7.0, 1.0, T0)], SCHEMAS["provider_procedures"])
    drugs = spark.createDataFrame(
        [(101, "ALPHA", "ALPHA", 20.0, T0), (101, "Brand A", "ALPHA", 20.0, T0),
         (101, "Brand B", "BETA 0.5%", 10.0, T0), (103, "GAMMA", "GAMMA", 30.0, T0),
         (103, "Brand B", "BETA 0.5%", 40.0, T0), (106, "ALPHA", "ALPHA", 11.0, T0)],
        SCHEMAS["provider_drugs"])
    return physicians, codes, procedures, drugs


def by_npi(df, cols):
    return {r["npi"]: tuple(round(r[c], 6) for c in cols) for r in df.collect()}


def test_tfidf_weights(fixture):
    _, codes, _, _ = fixture
    w = {(r.hcpcs_code, r.term): round(r.weight, 6) for r in tfidf.code_tfidf(codes).collect()}
    assert w == {("00100", "heart"): 0.894427, ("00100", "scan"): 0.447214,
                 ("93000", "heart"): 0.707107, ("93000", "test"): 0.707107,
                 ("93010", "heart"): 0.57735, ("93010", "scan"): 0.57735, ("93010", "test"): 0.57735,
                 ("G0008", "scan"): 0.707107, ("G0008", "test"): 0.707107}


def test_idf_formula(spark):
    docs = spark.createDataFrame([("d1", "aa bb"), ("d2", "aa bb"), ("d3", "aa bb bb"), ("d4", "aa")],
                                 SCHEMAS["procedure_codes"])
    vocab = {r.term: round(r.idf, 6) for r in tfidf.description_vocabulary(docs).collect()}
    assert vocab == {"aa": 1.0, "bb": 1.223144}
    w = {(r.hcpcs_code, r.term): round(r.weight, 6) for r in tfidf.code_tfidf(docs).collect()}
    assert w[("d1", "aa")] == 0.632952 and w[("d1", "bb")] == 0.774191
    assert w[("d3", "aa")] == 0.378388 and w[("d3", "bb")] == 0.925647
    assert w[("d4", "aa")] == 1.0 and ("d4", "bb") not in w


def test_cohort_term_centroids(fixture):
    physicians, codes, procedures, _ = fixture
    vocab = tfidf.description_vocabulary(codes)
    weights = tfidf.code_tfidf(codes, vocab)
    cohort = lab.positive_npis(lab.binary_label(physicians))
    got = {r.term: (round(r.tot, 6), round(r.avg, 6), round(r.pat, 6)) for r in
           tfidf.cohort_term_centroids(tfidf.matched_lines(procedures, codes), weights, vocab, cohort).collect()}
    assert got == {"heart": (21.067202, 2.366528, 12.986579),
                   "scan": (6.175785, 0.877386, 3.679444),
                   "test": (13.911785, 1.650986, 8.514443)}


def test_text_cosines(fixture):
    physicians, codes, procedures, _ = fixture
    vocab = tfidf.description_vocabulary(codes)
    weights = tfidf.code_tfidf(codes, vocab)
    matched = tfidf.matched_lines(procedures, codes)
    cohort = lab.positive_npis(lab.binary_label(physicians))
    cos = sim.text_cosines(tfidf.physician_term_profiles(matched, weights),
                           tfidf.cohort_term_centroids(matched, weights, vocab, cohort), matched)
    got = by_npi(cos, ["cos_tt", "cos_ta", "cos_at", "cos_aa", "cos_pt", "cos_pa"])
    assert got == {
        101: (0.963313, 0.995575, 0.95976, 0.989438, 0.963517, 0.99611),
        102: (0.914209, 0.914209, 0.937039, 0.937039, 0.910964, 0.910964),
        103: (0.623096, 0.772813, 0.66529, 0.804121, 0.617389, 0.768494),
        104: (0.0,) * 6,
    }


def test_activity_and_claims_cosines(fixture):
    physicians, _, procedures, drugs = fixture
    cohort = lab.positive_npis(lab.binary_label(physicians))
    pairs = agg.procedure_pair_sums(procedures)
    act = by_npi(sim.activity_cosines(pairs, sim.cohort_code_centroid(pairs, cohort)),
                 ["cos_proc_serv", "cos_proc_pat", "cos_proc_avg"])
    assert act == {101: (0.866822, 0.890871, 0.968468), 102: (0.498617, 0.454257, 0.249136),
                   103: (0.055317, 0.152783, 0.015563), 104: (0.222988, 0.377964, 0.149482),
                   105: (0.0, 0.0, 0.0)}
    dp = agg.drug_pair_sums(drugs)
    claims = by_npi(sim.claims_cosine(dp, sim.cohort_drug_centroid(dp, drugs, cohort), drugs), ["drug_cos_sim"])
    assert claims == {101: (1.0,), 103: (0.194029,), 106: (0.970143,)}


def test_totals_and_drug_statistics(fixture):
    _, _, procedures, drugs = fixture
    assert by_npi(agg.physician_totals(procedures), ["services", "patients", "services_per_patient"]) == {
        101: (16.0, 10.0, 1.6), 102: (9.0, 5.0, 1.8), 103: (9.0, 5.0, 1.8), 104: (5.0, 5.0, 1.0),
        105: (7.0, 1.0, 7.0)}
    assert by_npi(agg.drug_distinct_counts(drugs), ["n_claim_values", "n_brands", "n_generics"]) == {
        101: (2, 3, 2), 103: (2, 2, 2), 106: (1, 1, 1)}
    cols = ["claims_sum", "claims_mean", "is_generic_sum", "is_generic_mean",
            "generic_claims_sum", "generic_claims_mean"]
    assert by_npi(agg.generic_share_stats(drugs), cols) == {
        101: (50.0, 16.666667, 1.0, 0.333333, 20.0, 6.666667),
        103: (70.0, 35.0, 1.0, 0.5, 30.0, 15.0),
        106: (11.0, 11.0, 1.0, 1.0, 11.0, 11.0)}


def test_matrix_keeps_prescriber_features_and_width(fixture):
    physicians, codes, procedures, drugs = fixture
    inp = mx.sampled_inputs(physicians, codes, procedures, drugs)
    m = mx.feature_matrix(inp)
    assert sorted(r.npi for r in m.select("npi").distinct().collect()) == [101, 102, 103, 104]
    layout = mx.feature_layout(inp)
    assert layout.count() == 22 + 2 * 6 + 3
    idx = sorted(r.feature_index for r in layout.collect())
    assert idx == list(range(37))
    claims = {(r.npi, r.feature): r.value for r in
              m.filter(F.col("feature").isin("claims_sum", "drug_cos_sim", "claims_BETA 0.5%")).collect()}
    assert claims[(101, "claims_sum")] == 50.0 and claims[(103, "claims_sum")] == 70.0
    assert claims[(103, "claims_BETA 0.5%")] == 40.0
    assert round(claims[(101, "drug_cos_sim")], 6) == 1.0
    vec = {r.npi: r for r in mx.feature_vectors(m, layout, inp.entities).collect()}
    assert vec[104].size == 37 and len(vec[104].indices) == len(vec[104].values)
    assert all(v != 0 for r in vec.values() for v in r.values)
