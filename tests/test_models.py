"""Model jobs: shapes, laws and quality floors at scale 0.01."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from cohortlens.operators import matrix, models as md
from cohortlens.plans import matrix as plan, models as jobs
from cohortlens.plans.matrix import sampled_feature_inputs, store_features
from cohortlens.sources import load_tables


@pytest.fixture(scope="module")
def forest_predictions(spark, medium_dir):
    return jobs.random_forest(spark, medium_dir).collect()


def test_forest_recovers_the_specialty(forest_predictions):
    tp = sum(1 for r in forest_predictions if r.label == 1.0 and r.prediction == 1.0)
    pos = sum(1 for r in forest_predictions if r.label == 1.0)
    pred = sum(1 for r in forest_predictions if r.prediction == 1.0)
    assert pos > 0 and tp / pos >= 0.7 and tp / max(pred, 1) >= 0.6
    assert len({r.npi for r in forest_predictions}) == len(forest_predictions)
    assert all(0.0 <= r.probability <= 1.0 for r in forest_predictions)


def test_importances_cover_layout_and_sum_to_one(spark, small_dir, scratch):
    rows = jobs.specialty_forest_importances(spark, small_dir, model_dir=f"{scratch}/model").collect()
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-6
    assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
    assert sorted(r.feature_index for r in rows) == list(range(len(rows)))


def test_logistic_scores_every_test_entity(spark, small_dir):
    rows = jobs.logistic_classifier(spark, small_dir).collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    assert all(r.prediction == (1.0 if r.probability >= 0.5 else 0.0) for r in rows)


def test_out_of_bag_accuracy_beats_the_larger_class(spark, medium_dir):
    r = jobs.oob_accuracy(spark, medium_dir).first()
    assert r.scored > 0 and 0.75 <= r.oob_accuracy <= 1.0


def test_forest_search_marks_the_first_of_the_best_and_saves_it(spark, small_dir, scratch):
    grid = {"num_trees": [3, 8], "feature_subset": ["sqrt"], "max_depth": [2, 4], "min_leaf_fraction": [0.0, 0.2]}
    rows = jobs.forest_grid_search(spark, small_dir, grid, model_dir=f"{scratch}/forest-search").collect()
    assert [tuple(r)[:4] for r in rows] == [
        (n, "sqrt", depth, leaf) for n in (3, 8) for depth in (2, 4) for leaf in (0.0, 0.2)]
    recalls = [r.mean_recall for r in rows]
    assert [r.is_best for r in rows] == [i == recalls.index(max(recalls)) for i in range(len(rows))]
    saved = RandomForestClassificationModel.load(f"{scratch}/forest-search")
    assert saved.getNumTrees == next(r.num_trees for r in rows if r.is_best)


def test_two_models_are_fitted_from_one_stored_matrix(spark, small_dir, scratch, monkeypatch):
    features = store_features(sampled_feature_inputs(spark, small_dir), f"{scratch}/features")
    monkeypatch.setattr(plan, "store_features", lambda *_: pytest.fail("the matrix was built again"))
    monkeypatch.setitem(plan._stored, plan._state_of(spark, small_dir), features.path)
    forest, logistic = jobs.random_forest(spark, small_dir), jobs.logistic_classifier(spark, small_dir)
    assert {r["npi"] for r in forest.collect()} == {r["npi"] for r in logistic.collect()}


def test_changed_input_files_make_a_new_matrix(spark, scratch):
    tables = {"physicians": "npi long, specialty string", "procedure_codes": "hcpcs_code string, description string",
              "provider_procedures": "npi long, received_at timestamp", "provider_drugs": "npi long, received_at timestamp"}
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    before = plan._state_of(spark, scratch)
    assert plan._state_of(spark, scratch) == before
    spark.createDataFrame([(1, "Cardiology")], tables["physicians"]).write.mode("append").parquet(f"{scratch}/physicians.parquet")
    assert plan._state_of(spark, scratch) != before


def test_new_arrivals_are_scored_from_what_was_stored(spark, medium_dir, scratch):
    rows = jobs.score_new_arrivals(spark, medium_dir, out_dir=f"{scratch}/all").collect()
    hits = sum(r["label"] == r["prediction"] == 1.0 for r in rows)
    assert hits >= 0.7 * sum(r["label"] == 1.0 for r in rows) and hits >= 0.5 * sum(r["prediction"] == 1.0 for r in rows)

    # Without the lines of half of the new physicians, the others keep their scores.
    t = load_tables(spark, medium_dir)
    left = [r["npi"] for r in rows][::2]
    kept = t.procedures.where(F.col("npi").isin(left))
    arrivals = matrix.arrivals_inputs(t.physicians, t.procedure_codes, kept, t.drugs, t.physicians.select("npi").limit(0))
    again = {r["npi"]: r["probability"] for r in jobs.score_arrivals(arrivals, f"{scratch}/all").collect()}
    assert again == pytest.approx({r["npi"]: r["probability"] for r in rows if r["npi"] in set(left)})


def test_honest_recall_per_split(spark, medium_dir):
    rows = jobs.leakage_free_cross_val_recall(spark, medium_dir).orderBy("split").collect()
    assert [r["split"] for r in rows] == [0, 1, 2] and all(r["recall"] >= 0.6 and r["test_rows"] > 0 for r in rows)


def test_half_of_all_specialties_are_recognised(spark, medium_dir):
    rows = jobs.specialty_confusion_report(spark, medium_dir).toPandas()
    names = set(rows["actual"])
    assert len(rows) == len(names) ** 2 and names == set(rows["predicted"])
    everyone = rows["physicians"].sum()
    assert rows[rows["actual"] == rows["predicted"]]["physicians"].sum() >= 0.5 * everyone
    assert everyone == rows.drop_duplicates("actual")["actual_physicians"].sum()
    ranked = rows[rows["actual"] != rows["predicted"]].sort_values(["physicians", "actual", "predicted"], ascending=[False, True, True])
    assert list(ranked["confusion_rank"]) == list(range(1, len(ranked) + 1))


@pytest.mark.parametrize("job", [jobs.cross_val_recall, jobs.boosted_cross_val_recall])
def test_trees_find_most_positives_of_every_split(spark, medium_dir, job):
    rows = job(spark, medium_dir).collect()
    assert len(rows) == 3 and all(r["recall"] >= 0.6 for r in rows)


def test_every_physician_is_scored(spark, medium_dir, scratch):
    rows = jobs.score_physicians(spark, medium_dir, f"{scratch}/scored").toPandas()
    assert rows["npi"].is_unique and rows["probability"].between(0, 1).all()
    assert ((rows["probability"] > 0.5) == (rows["prediction"] == 1.0)).all()
    assert rows[rows["label"] == 1.0]["prediction"].mean() >= 0.7


def test_top_features_are_the_most_important_ones(spark, small_dir):
    rows = jobs.top_k_features(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 21))
    assert all(a["importance"] >= b["importance"] > 0 for a, b in zip(rows, rows[1:]))


def test_logistic_search_marks_the_first_of_the_best(spark, small_dir, scratch):
    grid = {"reg_param": [1e-4, 1e-2], "max_iter": [3, 9]}
    rows = jobs.logistic_grid_search(spark, small_dir, grid, f"{scratch}/logistic").collect()
    assert [tuple(r)[:2] for r in rows] == [(p, n) for p in grid["reg_param"] for n in grid["max_iter"]]
    recalls = [r["mean_recall"] for r in rows]
    assert [r["is_best"] for r in rows] == [i == recalls.index(max(recalls)) for i in range(4)]
    assert [r["recall"] is not None for r in jobs.logistic_cross_val_recall(spark, small_dir).collect()] == [True] * 3


def test_report_holds_both_models_with_counts_that_add_up(spark, small_dir):
    rows = {(r["model"], r["metric"]): r["value"] for r in jobs.specialty_model_report(spark, small_dir).collect()}
    tested = jobs.boosted_trees(spark, small_dir).count()
    for model in ("random_forest", "boosted_trees"):
        assert sum(rows[model, cell] for cell in ("tp", "fp", "tn", "fn")) == tested
        assert rows[model, "cv_recall_min"] <= rows[model, "cv_recall_mean"] <= rows[model, "cv_recall_max"]


def test_ties_go_to_the_earlier_candidate():
    assert md.best_index([0.5, 0.9, 0.9, 0.1]) == 1
