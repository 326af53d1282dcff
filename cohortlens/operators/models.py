"""Estimators, scoring, cross-validation and grid search.

Training data is one row per physician ``(npi, label, features)`` with a
sparse vector.  Fits are distributed jobs; only fitted models and
small per-split scores reach the driver.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.evaluation import recall_by_group
from cohortlens.operators.trees import BoostedTrees, TreesModel, fit_forest

SEED = 25
# Physicians in a partition of training rows: some ten megabytes of sparse vectors.
PARTITION_ROWS = 10_000


def logistic_model(reg_param: float = 1e-4, max_iter: int = 100) -> LogisticRegression:
    """L2-penalised logistic regression on unscaled features, no class weights."""
    return LogisticRegression(regParam=reg_param, elasticNetParam=0.0, maxIter=max_iter,
                              standardization=False, family="binomial")


class ForestModel(RandomForestClassificationModel):
    """A fitted forest whose trees are only wrapped for Python when asked for.

    PySpark reads every attribute but plain properties when it lists a model's
    parameters, and wrapping hundreds of trees takes longer than growing them.
    """

    trees = property(RandomForestClassificationModel.trees.func)


class Forest(RandomForestClassifier):
    def _create_model(self, java_model) -> ForestModel:
        return ForestModel(java_model)


def forest_model(num_trees: int = 10, feature_subset: str = "sqrt", max_depth: int = 30,
                 min_leaf_fraction: float = 0.0, seed: int = SEED) -> Forest:
    """Bootstrapped Gini trees; 30 is the deepest MLlib allows.  A leaf
    fraction of 0.0 means no minimum."""
    return Forest(numTrees=num_trees, impurity="gini", featureSubsetStrategy=feature_subset, maxDepth=max_depth,
                  minWeightFractionPerNode=min_leaf_fraction, bootstrap=True, subsamplingRate=1.0, seed=seed)


@dataclass(frozen=True)
class SparseForest:
    """The default forest of ``forest_model``, grown on the values that aren't 0 instead of on all features of every row."""

    trees: int = 10
    max_depth: int = 30
    seed: int = SEED

    def fit(self, rows: DataFrame) -> TreesModel:
        return fit_forest(rows, bootstrap_weights(self.trees, self.seed), self.trees, max_depth=self.max_depth, seed=self.seed)


def boosted_model(seed: int = SEED) -> BoostedTrees:
    """100 gradient-boosted depth-3 trees with logistic loss, each on 85% of the rows and 65% of the features."""
    return BoostedTrees(rounds=100, max_depth=3, step=0.1, row_subsample=0.85, feature_subsample=0.65,
                        min_child_weight=6.0, seed=seed)


def predict(model, data: DataFrame, strict: bool = False) -> DataFrame:
    """``(npi, label, probability, prediction)``; positive when probability
    >= 0.5, or > 0.5 with ``strict`` (the forest's majority rule)."""
    prob = vector_to_array(F.col("probability")).getItem(1)
    scored = model.transform(data).select("npi", "label", prob.alias("probability"))
    positive = F.col("probability") > 0.5 if strict else F.col("probability") >= 0.5
    return scored.withColumn("prediction", F.when(positive, 1.0).otherwise(0.0))


def fit_predict(estimator: Estimator | BoostedTrees | SparseForest, train: DataFrame, test: DataFrame, strict: bool = False) -> DataFrame:
    return predict(estimator.fit(train), test, strict)


def as_scored(predictions: DataFrame) -> DataFrame:
    return predictions.select("npi", (F.col("label") == 1.0).alias("actual"),
                              (F.col("prediction") == 1.0).alias("predicted"))


def split_recall(data: DataFrame, splits: DataFrame, estimator: Estimator | BoostedTrees | SparseForest, strict: bool = False,
                 split_col: str = "split", parallelism: int = 1) -> DataFrame:
    """Refit on each split's train rows, predict its test rows; recall per split."""
    ids = sorted(r[0] for r in splits.select(split_col).distinct().collect())

    def one(s):
        part = splits.filter(F.col(split_col) == s)
        train = data.join(part.filter(~F.col("is_test")).select("npi"), "npi", "left_semi")
        test = data.join(part.filter(F.col("is_test")).select("npi"), "npi", "left_semi")
        preds = fit_predict(estimator, train, test, strict)
        return as_scored(preds).withColumn(split_col, F.lit(s)).cache()

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(one, ids))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return recall_by_group(out, split_col)


@dataclass(frozen=True)
class Candidate:
    params: dict
    estimator: Estimator | BoostedTrees | SparseForest
    strict: bool = False


def training_rows(data: DataFrame) -> DataFrame:
    """The same rows, cached in partitions of about ``PARTITION_ROWS``.

    Every partition sums up every node of every tree that is being grown, so
    few rows in many partitions cost far more than they save.
    """
    partitions = 1 + data.count() // PARTITION_ROWS
    return data.repartition(partitions, "npi").sortWithinPartitions("npi").cache()


def cached_folds(data: DataFrame, splits: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """Train and test rows of each split, cached for many fits."""
    folds = []
    for s in sorted(r[0] for r in splits.select("split").distinct().collect()):
        part = splits.filter(F.col("split") == s)
        folds.append(tuple(training_rows(data.join(part.filter(rows).select("npi"), "npi", "left_semi"))
                           for rows in (~F.col("is_test"), F.col("is_test"))))
    return folds


def grid_search(data: DataFrame, splits: DataFrame, candidates: list[Candidate],
                parallelism: int = 4) -> list[float]:
    """Mean test recall over the splits for every candidate, in candidate order.

    Each split's train and test rows are cached once; candidate fits run on
    a small thread pool so several distributed fits share the cluster.
    """
    folds = cached_folds(data, splits)

    def recall_of(task):
        cand, (train, test) = task
        preds = fit_predict(cand.estimator, train, test, cand.strict)
        row = as_scored(preds).agg(F.count_if(F.col("actual") & F.col("predicted")).alias("tp"),
                                   F.count_if(F.col("actual")).alias("pos")).first()
        return row["tp"] / row["pos"] if row["pos"] else 0.0

    tasks = [(c, f) for c in candidates for f in folds]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        recalls = list(pool.map(recall_of, tasks))
    for train, test in folds:
        train.unpersist()
        test.unpersist()
    k = len(folds)
    return [sum(recalls[i * k:(i + 1) * k]) / k for i in range(len(candidates))]


def best_index(scores: list[float]) -> int:
    """Highest score; ties go to the earlier candidate."""
    best = 0
    for i, s in enumerate(scores):
        if s > scores[best]:
            best = i
    return best


def _poisson_one_cdf(max_k: int = 12) -> list[float]:
    total, out = 0.0, []
    for k in range(max_k + 1):
        total += math.exp(-1.0) / math.factorial(k)
        out.append(total)
    return out


def bootstrap_weights(trees: int, seed: int = SEED) -> Column:
    """How often each tree of a forest sees a row of ``npi``: Poisson(1) draws by inverse CDF.

    The uniform numbers behind them come from the md5 hash of seed, tree and npi.
    """
    def uniform(tree: Column) -> Column:
        h = F.md5(F.concat(F.lit(f"{seed}:oob:"), tree.cast("string"), F.lit(":"), F.col("npi").cast("string")))
        return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / float(16 ** 13)

    cdf = F.array(*map(F.lit, _poisson_one_cdf()))
    draws = F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), uniform)
    return F.transform(draws, lambda u: F.size(F.filter(cdf, lambda c: c <= u)).cast("double"))
