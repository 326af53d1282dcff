"""Model jobs: holdout fits, scoring, importances, cross-validation, tuning."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators import evaluation as ev
from cohortlens.operators import forests as fo
from cohortlens.operators import matrix as mx
from cohortlens.operators import models as md
from cohortlens.operators import splits as sp
from cohortlens.operators.trees import TreesModel, fit_forest
from cohortlens.plans.evaluation import training_positives
from cohortlens.plans.matrix import (
    feature_set, read_features, sampled_entities, sampled_feature_inputs, store_features)
from cohortlens.session import checkpoint_dir, scratch_path
from cohortlens.sources import load_tables


@dataclass(frozen=True)
class ModelData:
    """Training rows ``(npi, label, features)``, cached, and the layout that names each vector position."""

    data: DataFrame
    layout: DataFrame
    entities: DataFrame


def model_data(spark: SparkSession, data_dir: str) -> ModelData:
    """Read the stored matrix of the input tables, which is built if there is none."""
    features = feature_set(spark, data_dir)
    return ModelData(data=md.training_rows(features.vectors), layout=features.layout, entities=features.entities)


def _holdout_parts(md_: ModelData):
    split = sp.holdout_split(md_.entities).checkpoint(eager=True)
    train = md_.data.join(split.filter(~F.col("is_test")).select("npi"), "npi", "left_semi")
    test = md_.data.join(split.filter(F.col("is_test")).select("npi"), "npi", "left_semi")
    return md.training_rows(train), test


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.holdout_split(sampled_entities(spark, data_dir))


def stratified_shuffle_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.stratified_shuffle_split(sampled_entities(spark, data_dir))


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.stratified_kfold(sampled_entities(spark, data_dir))


def logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _holdout_parts(model_data(spark, data_dir))
    return md.fit_predict(md.logistic_model(), train, test)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _holdout_parts(model_data(spark, data_dir))
    return md.fit_predict(md.SparseForest(), train, test, strict=True)


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _holdout_parts(model_data(spark, data_dir))
    return md.fit_predict(md.boosted_model(), train, test)


def _importance_table(spark: SparkSession, model, layout: DataFrame) -> DataFrame:
    found = model.importances()
    schema = T.StructType([T.StructField("feature_index", T.IntegerType()),
                           T.StructField("importance", T.DoubleType())])
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(found.tolist()) if v != 0.0], schema)
    ranked_order = Window.orderBy(F.desc("importance"), F.asc("feature_index"))
    table = (layout.join(rows, "feature_index", "left")
             .select("feature", "feature_index", F.coalesce("importance", F.lit(0.0)).alias("importance")))
    return table.withColumn("rank", F.row_number().over(ranked_order).cast("int"))


def specialty_forest_importances(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the forest on every matrix row and rank all features by importance.

    The ranking window runs over the layout (one row per feature), whose size
    is bounded by the code and drug vocabularies.
    """
    d = model_data(spark, data_dir)
    model = md.SparseForest().fit(d.data)
    model.save(model_dir or scratch_path(spark, "forest-model"), mode="overwrite")
    return _importance_table(spark, model, d.layout)


def top_k_features(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    d = model_data(spark, data_dir)
    train, _ = _holdout_parts(d)
    model = md.SparseForest().fit(train)
    table = _importance_table(spark, model, d.layout)
    return table.filter(F.col("rank") <= k).select("rank", "feature", "importance")


def score_physicians(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the forest on the sampled matrix and score every labelled physician.

    Population features are mapped by name onto the training layout;
    features the model never saw are dropped and missing ones are 0.  The
    model and the scored table are written under ``out_dir``.
    """
    d = model_data(spark, data_dir)
    model = md.SparseForest().fit(d.data)
    target = out_dir or scratch_path(spark, "scored-physicians")
    model.save(f"{target}/model", mode="overwrite")
    t = load_tables(spark, data_dir)
    pop = mx.materialize(mx.population_inputs(t.physicians, t.procedure_codes, t.procedures, t.drugs))
    pop_matrix = mx.feature_matrix(pop)
    vectors = mx.feature_vectors(pop_matrix, d.layout, pop.entities)
    scored = md.predict(model, mx.as_ml_vectors(vectors), strict=True)
    scored.write.mode("errorifexists").parquet(f"{target}/scores")
    return spark.read.parquet(f"{target}/scores")


def _cv(spark, data_dir, estimator, strict):
    d = model_data(spark, data_dir)
    splits = sp.stratified_shuffle_split(d.entities).checkpoint(eager=True)
    return md.split_recall(d.data, splits, estimator, strict=strict, parallelism=3)


def cross_val_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cv(spark, data_dir, md.SparseForest(), True)


def boosted_cross_val_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cv(spark, data_dir, md.boosted_model(), False)


def logistic_cross_val_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cv(spark, data_dir, md.logistic_model(), False)


LOGISTIC_GRID = {"reg_param": [3e-5, 1e-4, 3e-4, 1e-3, 3e-3], "max_iter": [3, 5, 7, 9]}
FOREST_GRID = {"num_trees": [100, 300, 500, 700], "feature_subset": ["sqrt", "log2"],
               "max_depth": [3, 5, 7, 9], "min_leaf_fraction": [0.0, 0.1, 0.2]}


def logistic_grid_search(spark: SparkSession, data_dir: str, grid: dict | None = None,
                         model_dir: str | None = None, parallelism: int = 4) -> DataFrame:
    """Mean split recall for each (penalty, iterations) pair; refit the best."""
    g = grid or LOGISTIC_GRID
    d = model_data(spark, data_dir)
    splits = sp.stratified_shuffle_split(d.entities).checkpoint(eager=True)
    cands = [md.Candidate({"reg_param": r, "max_iter": it}, md.logistic_model(r, it))
             for r in g["reg_param"] for it in g["max_iter"]]
    scores = md.grid_search(d.data, splits, cands, parallelism)
    best = md.best_index(scores)
    cands[best].estimator.fit(d.data).write().overwrite().save(
        model_dir or scratch_path(spark, "logistic-best"))
    schema = T.StructType([T.StructField("reg_param", T.DoubleType()), T.StructField("max_iter", T.IntegerType()),
                           T.StructField("mean_recall", T.DoubleType()), T.StructField("is_best", T.BooleanType())])
    return spark.createDataFrame(
        [(c.params["reg_param"], c.params["max_iter"], s, i == best)
         for i, (c, s) in enumerate(zip(cands, scores))], schema)


def forest_grid_search(spark: SparkSession, data_dir: str, grid: dict | None = None,
                       model_dir: str | None = None, parallelism: int = 8) -> DataFrame:
    """Mean split recall for each forest setting; refit the best on all rows and save it.

    Forests that differ only in size or depth are scored from one fit.
    """
    g = grid or FOREST_GRID
    d = model_data(spark, data_dir)
    splits = sp.stratified_shuffle_split(d.entities).checkpoint(eager=True)
    settings = [{"feature_subset": f, "min_leaf_fraction": w} for f in g["feature_subset"] for w in g["min_leaf_fraction"]]
    found = fo.forest_recalls(d.data, splits, g["num_trees"], g["max_depth"], settings, parallelism)
    by_setting = {tuple(setting.values()): recalls for setting, recalls in zip(settings, found)}
    cands = [{"num_trees": n, "feature_subset": f, "max_depth": depth, "min_leaf_fraction": w}
             for n in g["num_trees"] for f in g["feature_subset"] for depth in g["max_depth"] for w in g["min_leaf_fraction"]]
    scores = [by_setting[c["feature_subset"], c["min_leaf_fraction"]][c["num_trees"], c["max_depth"]] for c in cands]
    best = md.best_index(scores)
    md.forest_model(**cands[best]).fit(d.data).write().overwrite().save(
        model_dir or scratch_path(spark, "forest-best"))
    d.data.unpersist()
    schema = T.StructType([
        T.StructField("num_trees", T.IntegerType()), T.StructField("feature_subset", T.StringType()),
        T.StructField("max_depth", T.IntegerType()), T.StructField("min_leaf_fraction", T.DoubleType()),
        T.StructField("mean_recall", T.DoubleType()), T.StructField("is_best", T.BooleanType())])
    return spark.createDataFrame(
        [(*c.values(), s, i == best) for i, (c, s) in enumerate(zip(cands, scores))], schema)


def specialty_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout test metrics, confusion counts and 3-fold recall on the
    training part, for the forest and the boosted trees."""
    d = model_data(spark, data_dir)
    split = sp.holdout_split(d.entities).checkpoint(eager=True)
    train_ids = split.filter(~F.col("is_test")).select("npi")
    train = d.data.join(train_ids, "npi", "left_semi").cache()
    test = d.data.join(split.filter(F.col("is_test")).select("npi"), "npi", "left_semi").cache()
    folds = sp.stratified_kfold(d.entities).join(train_ids, "npi", "left_semi")
    # every fold is a test set once; its complement within the train part is the train set
    fold_splits = (folds.select("npi", F.col("fold").alias("home"))
                   .withColumn("split", F.explode(F.array(*[F.lit(i) for i in range(sp.N_FOLDS)])))
                   .select("npi", "split", (F.col("home") == F.col("split")).alias("is_test")))
    fold_splits = fold_splits.checkpoint(eager=True)
    parts = []
    for name, est, strict in (("random_forest", md.SparseForest(), True),
                              ("boosted_trees", md.boosted_model(), False)):
        preds = md.fit_predict(est, train, test, strict)
        m = ev.classification_metrics(md.as_scored(preds))
        cv = ev.score_summary(md.split_recall(train, fold_splits, est, strict, parallelism=3),
                              "recall", "cv_recall")
        metrics = m.select(F.explode(F.array(*[
            F.struct(F.lit(k).alias("metric"), F.col(k).cast("double").alias("value"))
            for k in ("accuracy", "precision", "recall", "tp", "fp", "tn", "fn")]))).select("col.*")
        cvm = cv.select(F.explode(F.array(*[
            F.struct(F.lit(k).alias("metric"), F.col(k).cast("double").alias("value"))
            for k in ("cv_recall_mean", "cv_recall_std", "cv_recall_min", "cv_recall_max")]))).select("col.*")
        parts.append(metrics.unionByName(cvm).select(F.lit(name).alias("model"), "metric", "value"))
    return parts[0].unionByName(parts[1])


def oob_accuracy(spark: SparkSession, data_dir: str, trees: int = 10) -> DataFrame:
    """Out-of-bag accuracy of a bootstrapped forest.

    All trees grow together, and how often each of them sees a physician is a
    Poisson(1) number derived from a hash of (seed, tree, npi) -- the same
    resampling a bootstrap performs.  Each physician is then judged only by the
    trees whose weight for it is 0.
    """
    rows = model_data(spark, data_dir).data
    weights = md.bootstrap_weights(trees)
    judged = fit_forest(rows, weights, trees).votes(rows).withColumn("weights", weights)
    unseen = F.filter(F.arrays_zip("votes", "weights"), lambda tree: tree["weights"] == 0)
    total = F.aggregate(unseen, F.lit(0.0), lambda total, tree: total + tree["votes"])
    per = judged.select("label", total.alias("total"), F.size(unseen).alias("n")).where("n > 0")
    correct = (F.when(F.col("total") / F.col("n") > 0.5, 1.0).otherwise(0.0) == F.col("label"))
    return per.agg(F.count(F.lit(1)).alias("scored"),
                   F.coalesce(F.avg(correct.cast("double")), F.lit(0.0)).alias("oob_accuracy"))


def leakage_free_cross_val_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest recall and precision per stratified split, with features that never saw the test physicians.

    All ten cosines are measured anew for each split, against centroids of its
    training positives.
    """
    inp = sampled_feature_inputs(spark, data_dir)
    splits = sp.stratified_shuffle_split(inp.entities).checkpoint()
    plain, layout = mx.label_free_features(inp).checkpoint(), mx.feature_layout(inp).checkpoint()
    scored = []
    for number in range(sp.N_SPLITS):
        split = splits.filter(F.col("split") == number)
        centroids = mx.fit_centroids(replace(inp, cohort=training_positives(inp.entities, split)))
        matrix = mx.with_cosines(plain, mx.cosine_features(inp, centroids))
        rows = mx.as_ml_vectors(mx.feature_vectors(matrix, layout, inp.entities)).checkpoint()
        (train, test), = md.cached_folds(rows, split)
        predictions = md.fit_predict(md.SparseForest(), train, test, strict=True)
        scored.append(md.as_scored(predictions).withColumn("split", F.lit(number)).checkpoint())
        train.unpersist()
        test.unpersist()
    return ev.recall_by_group(reduce(DataFrame.unionByName, scored), "split")


# Lines received before this moment are known when the arrivals model is trained.
CUTOFF = datetime(2025, 10, 1, tzinfo=timezone.utc)


def score_new_arrivals(spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Train on all lines received before ``cutoff``, then classify the physicians who first appear later.

    The features, centroids, layout and forest of the training are written under
    ``out_dir``, and new physicians are scored from what is stored there.
    """
    target = out_dir or scratch_path(spark, "arrivals")
    checkpoint_dir(spark)
    t = load_tables(spark, data_dir)
    procedures, drugs = (lines.filter(F.col("received_at") < F.lit(cutoff)) for lines in (t.procedures, t.drugs))
    stored = store_features(mx.materialize(mx.sampled_inputs(t.physicians, t.procedure_codes, procedures, drugs)), f"{target}/features")
    rows = md.training_rows(stored.vectors)
    md.SparseForest().fit(rows).save(f"{target}/model")
    rows.unpersist()
    known = procedures.select("npi").union(drugs.select("npi")).distinct()
    score_arrivals(mx.arrivals_inputs(t.physicians, t.procedure_codes, t.procedures, t.drugs, known), target).write.parquet(
        f"{target}/scores")
    return spark.read.parquet(f"{target}/scores")


def score_arrivals(arrivals: mx.FeatureInputs, store: str) -> DataFrame:
    """Classify physicians by the model, centroids and layout that a training left in ``store``."""
    features = read_features(arrivals.codes.sparkSession, f"{store}/features")
    arrivals = mx.materialize(arrivals)
    matrix = mx.feature_matrix(arrivals, features.centroids)
    vectors = mx.as_ml_vectors(mx.feature_vectors(matrix, features.layout, arrivals.entities))
    return md.predict(TreesModel.load(features.matrix.sparkSession, f"{store}/model"), vectors, strict=True)


def specialty_confusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often physicians of each specialty are taken for another by what they bill and prescribe.

    A forest over all specialties predicts every physician from the two folds
    that the physician isn't in.  Features that depend on labels are left out.
    ``confusion_rank`` orders the pairs of different specialties, the most
    confused first.
    """
    checkpoint_dir(spark)
    t = load_tables(spark, data_dir)
    inp = mx.population_inputs(t.physicians, t.procedure_codes, t.procedures, t.drugs)
    stated = t.physicians.filter(F.col("specialty").isNotNull()).groupBy("npi").agg(F.min("specialty").alias("specialty"))
    inp = mx.materialize(replace(inp, entities=inp.entities.join(stated.select("npi"), "npi", "left_semi")))
    named = inp.entities.join(stated, "npi").select("npi", "specialty").checkpoint()
    names = [r[0] for r in named.select("specialty").distinct().orderBy("specialty").collect()]
    classes = spark.createDataFrame(list(enumerate(names)), "class int, specialty string")
    layout = mx.label_free_layout(mx.feature_layout(inp)).checkpoint()
    vectors = mx.as_ml_vectors(mx.feature_vectors(mx.label_free_features(inp), layout, inp.entities)).checkpoint()
    folds = sp.stratified_kfold(named.select("npi", F.col("specialty").alias("label")))
    label = F.col("class").cast("double").alias("label", metadata={"ml_attr": {"type": "nominal", "vals": names}})
    rows = md.training_rows(vectors.drop("label").join(named, "npi").join(classes, "specialty").join(folds, "npi")
                            .select("npi", "fold", label, "features"))
    guessed = []
    for fold in range(sp.N_FOLDS):
        model = md.forest_model().fit(rows.filter(F.col("fold") != fold))
        guessed.append(model.transform(rows.filter(F.col("fold") == fold)).select("label", "prediction").checkpoint())
    rows.unpersist()
    return ev.confusion_by_class(reduce(DataFrame.unionByName, guessed), names)
