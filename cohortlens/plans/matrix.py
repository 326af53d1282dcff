"""Jobs that assemble, store, lay out, vectorise and export the feature matrix."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import matrix as mx
from cohortlens.session import checkpoint_dir, scratch_path
from cohortlens.sources import load_tables

# Where this process has stored the features of which input files.
_stored: dict[tuple, str] = {}


@dataclass(frozen=True)
class FeatureSet:
    """A stored matrix with all that goes with it, for any number of models.

    ``vectors`` are training rows ``(npi, label, features)``, ``layout`` names
    each vector position, ``entities`` has ``(npi, label)``, and ``centroids`` are
    what the cosines were measured against.
    """

    path: str
    matrix: DataFrame
    layout: DataFrame
    entities: DataFrame
    vectors: DataFrame
    centroids: mx.Centroids


def read_features(spark: SparkSession, path: str) -> FeatureSet:
    parts = {name: spark.read.parquet(f"{path}/{name}") for name in ("matrix", "layout", "entities", "vectors")}
    return FeatureSet(path=path, centroids=mx.Centroids.load(spark, f"{path}/centroids"), **parts)


def store_features(inp: mx.FeatureInputs, path: str) -> FeatureSet:
    """Build every feature of ``inp`` once and write them to the new folder ``path``."""
    spark = inp.codes.sparkSession
    mx.fit_centroids(inp).save(f"{path}/centroids")
    mx.feature_matrix(inp, mx.Centroids.load(spark, f"{path}/centroids")).write.parquet(f"{path}/matrix")
    mx.feature_layout(inp).write.parquet(f"{path}/layout")
    inp.entities.write.parquet(f"{path}/entities")
    matrix, layout, entities = (spark.read.parquet(f"{path}/{name}") for name in ("matrix", "layout", "entities"))
    mx.as_ml_vectors(mx.feature_vectors(matrix, layout, entities)).write.parquet(f"{path}/vectors")
    return read_features(spark, path)


def _state_of(spark: SparkSession, data_dir: str) -> tuple:
    """Tells whether the input files are still the same: their paths, sizes and times of change."""
    t = load_tables(spark, data_dir)
    files = [table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
             for table in (t.physicians, t.procedure_codes, t.procedures, t.drugs)]
    every = files[0].union(files[1]).union(files[2]).union(files[3])
    state = every.select(F.sort_array(F.collect_list(F.struct("*"))).cast("string")).first()[0]
    return spark.sparkContext.applicationId, state


def sampled_feature_inputs(spark: SparkSession, data_dir: str) -> mx.FeatureInputs:
    """Rebalanced inputs with the shared pieces checkpointed once."""
    checkpoint_dir(spark)
    t = load_tables(spark, data_dir)
    return mx.materialize(mx.sampled_inputs(t.physicians, t.procedure_codes, t.procedures, t.drugs))


def sampled_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The physicians of the matrix, ``(npi, label)``, without its features."""
    checkpoint_dir(spark)
    t = load_tables(spark, data_dir)
    return mx.sampled_inputs(t.physicians, t.procedure_codes, t.procedures, t.drugs).entities


def build_feature_set(spark: SparkSession, data_dir: str) -> FeatureSet:
    """Build the rebalanced matrix anew and store it for the model jobs of this process."""
    state = _state_of(spark, data_dir)
    features = store_features(sampled_feature_inputs(spark, data_dir), scratch_path(spark, "features"))
    _stored[state] = features.path
    return features


def feature_set(spark: SparkSession, data_dir: str) -> FeatureSet:
    """The rebalanced matrix: the stored one if its input files haven't changed since, else a new one."""
    path = _stored.get(_state_of(spark, data_dir))
    return read_features(spark, path) if path else build_feature_set(spark, data_dir)


def specialty_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job: build the rebalanced, labelled matrix in long form and store it for the model jobs."""
    return build_feature_set(spark, data_dir).matrix


def all_physician_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    checkpoint_dir(spark)
    inp = mx.materialize(mx.population_inputs(t.physicians, t.procedure_codes, t.procedures, t.drugs))
    return mx.feature_matrix(inp).checkpoint(eager=True)


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.feature_layout(sampled_feature_inputs(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    features = feature_set(spark, data_dir)
    return mx.feature_vectors(features.matrix, features.layout, features.entities)


def export_feature_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write features and labels as CSV folders and read the labels back."""
    features = feature_set(spark, data_dir)
    target = out_dir or scratch_path(spark, "feature-export")
    _, labels_path = mx.export_feature_csv(features.matrix, features.entities, target)
    return mx.read_exported(spark, labels_path, mx.LABELS_CSV_SCHEMA)
