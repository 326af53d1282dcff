"""Laws that must hold on real tables whatever the exact values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cohortlens.operators import aggregates as agg
from cohortlens.operators import labels as lab
from cohortlens.operators import similarity as sim
from cohortlens.operators import splits as sp
from cohortlens.operators import tfidf
from cohortlens.plans.matrix import sampled_feature_inputs
from cohortlens.sources import load_tables


def test_tfidf_rows_have_unit_norm(spark, small_dir):
    codes = load_tables(spark, small_dir).procedure_codes
    norms = (tfidf.code_tfidf(codes).groupBy("hcpcs_code")
             .agg(F.sum(F.col("weight") ** 2).alias("n2"), F.max("weight").alias("mx"),
                  F.min("weight").alias("mn")).collect())
    assert norms
    assert all(abs(r.n2 - 1.0) < 1e-9 and 0 < r.mn and r.mx <= 1.0 + 1e-12 for r in norms)


def test_sample_sizes_are_exact(spark, small_dir):
    labels = lab.binary_label(load_tables(spark, small_dir).physicians)
    pos = labels.filter("target").count()
    neg = labels.filter("NOT target").count()
    sample = lab.undersample(labels)
    assert sample.filter("target").count() == pos
    assert sample.filter("NOT target").count() == min(neg, math.floor(pos / 0.5))
    assert sample.count() == sample.select("npi").distinct().count()


def test_sample_does_not_depend_on_partitioning(spark, small_dir):
    labels = lab.binary_label(load_tables(spark, small_dir).physicians)
    a = {r.npi for r in lab.undersample(labels).collect()}
    b = {r.npi for r in lab.undersample(labels.repartition(7)).collect()}
    assert a == b


def test_splits_respect_sizes_and_quotas(spark, small_dir):
    ent = sampled_feature_inputs(spark, small_dir).entities
    n = ent.count()
    t = math.ceil(0.1 * n)
    hold = sp.holdout_split(ent)
    assert hold.filter("is_test").count() == t and hold.count() == n
    sss = sp.stratified_shuffle_split(ent).join(ent, "npi")
    per = {(r.split, r.label): r.c for r in
           sss.filter("is_test").groupBy("split", "label").agg(F.count("*").alias("c")).collect()}
    for s in range(3):
        assert per.get((s, 0.0), 0) + per.get((s, 1.0), 0) == t
    folds = sp.stratified_kfold(ent).join(ent, "npi").groupBy("label", "fold").count().collect()
    by_label = {}
    for r in folds:
        by_label.setdefault(r.label, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in by_label.values())


def test_cosines_stable_under_repartition(spark, small_dir):
    t = load_tables(spark, small_dir)
    cohort = lab.positive_npis(lab.binary_label(t.physicians))

    def scores(procs):
        pairs = agg.procedure_pair_sums(procs)
        return {r.npi: round(r.cos_proc_serv, 9)
                for r in sim.activity_cosines(pairs, sim.cohort_code_centroid(pairs, cohort)).collect()}

    assert scores(t.procedures) == scores(t.procedures.repartition(11, "hcpcs_code"))


def test_non_negative_inputs_give_cosines_in_unit_interval(spark, small_dir):
    t = load_tables(spark, small_dir)
    procs = t.procedures.filter(F.col("line_srvc_cnt") >= 0)
    cohort = lab.positive_npis(lab.binary_label(t.physicians))
    pairs = agg.procedure_pair_sums(procs)
    cos = sim.activity_cosines(pairs, sim.cohort_code_centroid(pairs, cohort))
    r = cos.agg(F.min("cos_proc_serv"), F.max("cos_proc_serv"), F.min("cos_proc_avg"),
                F.max("cos_proc_avg")).first()
    assert r[0] >= -1e-12 and r[1] <= 1 + 1e-12 and r[2] >= -1e-12 and r[3] <= 1 + 1e-12
