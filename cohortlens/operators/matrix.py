"""The labelled feature matrix, its layout, sparse vectors and CSV export.

The matrix is kept in long form ``(npi, feature, value, label)``: the 22
scalar features of every entity, plus one row per non-zero per-code and
per-drug value.  Its width, ``22 + 2C + G``, grows with the number of codes
and drug names (a vocabulary), never with the number of lines, and no column
is named after data, so names with dots, commas or quotes are safe.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators import aggregates as agg
from cohortlens.operators import labels as lab
from cohortlens.operators import similarity as sim
from cohortlens.operators import tfidf

ACTIVITY_FEATURES = ["cos_proc_serv", "cos_proc_pat", "cos_proc_avg"]
TEXT_FEATURES = ["cos_tt", "cos_ta", "cos_at", "cos_aa", "cos_pt", "cos_pa"]
TOTAL_FEATURES = ["services", "patients", "services_per_patient"]
CLAIMS_COSINE_FEATURES = ["drug_cos_sim"]
DISTINCT_FEATURES = ["n_claim_values", "n_brands", "n_generics"]
SHARE_FEATURES = ["claims_sum", "claims_mean", "is_generic_sum", "is_generic_mean",
                  "generic_claims_sum", "generic_claims_mean"]
# Scalar features after the per-code block, in layout order.
TAIL_FEATURES = (TEXT_FEATURES + TOTAL_FEATURES + CLAIMS_COSINE_FEATURES
                 + DISTINCT_FEATURES + SHARE_FEATURES)
SCALAR_FEATURES = ACTIVITY_FEATURES + TAIL_FEATURES
COSINE_FEATURES = ACTIVITY_FEATURES + TEXT_FEATURES + CLAIMS_COSINE_FEATURES


@dataclass(frozen=True)
class FeatureInputs:
    """What the matrix is built from.

    ``entities`` holds ``(npi, label)``; ``procedures`` and ``drugs`` are the
    fact lines already restricted to the kept physicians; the two cohorts are
    the physicians whose mean vectors the cosines compare against.
    """

    entities: DataFrame
    procedures: DataFrame
    drugs: DataFrame
    codes: DataFrame
    cohort: DataFrame
    pairs: DataFrame | None = None
    drug_pairs: DataFrame | None = None

    def procedure_pairs(self) -> DataFrame:
        """Per-(npi, code) services, patients, ratio sums and line counts."""
        return self.pairs if self.pairs is not None else agg.procedure_pair_stats(self.procedures)

    def drug_claim_pairs(self) -> DataFrame:
        return self.drug_pairs if self.drug_pairs is not None else agg.drug_pair_sums(self.drugs)


def materialize(inp: FeatureInputs) -> FeatureInputs:
    """Checkpoint the pieces every feature block reuses.

    The entity list and cohort are one row per physician; the pair sums are
    the largest intermediate and feed the centroid, the cosines, the sparse
    block and the layout.  Writing each once to the shared checkpoint folder
    replaces repeated recomputation from raw lines (and the scalar
    subqueries over them) with a read, and cuts the lineage so a lost
    executor costs only its own partitions.
    """
    return FeatureInputs(
        entities=inp.entities.checkpoint(eager=True),
        procedures=inp.procedures,
        drugs=inp.drugs,
        codes=inp.codes,
        cohort=inp.cohort.checkpoint(eager=True),
        pairs=inp.procedure_pairs().checkpoint(eager=True),
        drug_pairs=inp.drug_claim_pairs().checkpoint(eager=True),
    )


def arrivals_inputs(physicians: DataFrame, codes: DataFrame, procedures: DataFrame, drugs: DataFrame,
                    known: DataFrame) -> FeatureInputs:
    """All lines of the physicians who aren't among the ``known`` npis; without a cohort of their own."""
    labels = lab.binary_label(physicians).join(known, "npi", "left_anti")
    entities = _entities(labels, lab.restrict_to(procedures, labels), codes)
    return FeatureInputs(entities=entities, procedures=lab.restrict_to(procedures, entities),
                         drugs=lab.restrict_to(drugs, entities), codes=codes, cohort=entities.limit(0).select("npi"))


def _entities(keep: DataFrame, procedures: DataFrame, codes: DataFrame) -> DataFrame:
    with_matched = tfidf.matched_lines(procedures, codes).select("npi").distinct()
    return (keep.join(with_matched, "npi", "left_semi")
            .select("npi", F.col("target").cast("double").alias("label")))


def sampled_inputs(physicians: DataFrame, codes: DataFrame, procedures: DataFrame,
                   drugs: DataFrame, ratio: float = lab.SAMPLE_RATIO,
                   seed: int = lab.SEED) -> FeatureInputs:
    """Rebalanced inputs: facts of sampled physicians, cohort of sampled positives."""
    sample = lab.undersample(lab.binary_label(physicians), ratio, seed).checkpoint(eager=True)
    procs = lab.restrict_to(procedures, sample)
    return FeatureInputs(
        entities=_entities(sample, procs, codes),
        procedures=procs,
        drugs=lab.restrict_to(drugs, sample),
        codes=codes,
        cohort=lab.positive_npis(sample),
    )


def population_inputs(physicians: DataFrame, codes: DataFrame, procedures: DataFrame,
                      drugs: DataFrame) -> FeatureInputs:
    """Every labelled physician with a matched line; no rebalancing."""
    labels = lab.binary_label(physicians)
    entities = _entities(labels, lab.restrict_to(procedures, labels), codes)
    return FeatureInputs(
        entities=entities,
        procedures=lab.restrict_to(procedures, entities),
        drugs=lab.restrict_to(drugs, entities),
        codes=codes,
        cohort=entities.filter(F.col("label") == 1.0).select("npi"),
    )


@dataclass(frozen=True)
class Centroids:
    """The mean vectors of a cohort, and the term weights of procedure codes.

    Each has one row per code, drug name or term, or per term of a code.  They
    are all that the cosines of a physician need besides the physician's own lines.
    """

    codes: DataFrame
    drugs: DataFrame
    terms: DataFrame
    weights: DataFrame

    def save(self, path: str) -> None:
        for field in fields(self):
            getattr(self, field.name).write.parquet(f"{path}/{field.name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Centroids:
        return cls(**{field.name: spark.read.parquet(f"{path}/{field.name}") for field in fields(cls)})


def fit_centroids(inp: FeatureInputs) -> Centroids:
    """Centroids of the cohort in ``inp``, checkpointed as their norms and joins read them several times."""
    pairs = inp.procedure_pairs()
    vocab = tfidf.description_vocabulary(inp.codes).checkpoint(eager=True)
    weights = tfidf.code_tfidf(inp.codes, vocab).checkpoint(eager=True)
    matched = pairs.join(inp.codes.select("hcpcs_code"), "hcpcs_code", "left_semi")
    return Centroids(
        codes=sim.cohort_code_centroid(pairs, inp.cohort).checkpoint(eager=True),
        drugs=sim.cohort_drug_centroid(inp.drug_claim_pairs(), inp.drugs, inp.cohort).checkpoint(eager=True),
        terms=tfidf.cohort_term_centroids_from_pairs(matched, weights, vocab, inp.cohort).checkpoint(eager=True),
        weights=weights)


def _per_entity(inp: FeatureInputs, blocks: list[DataFrame], names: list[str]) -> DataFrame:
    """One wide row of features per entity; missing values are 0."""
    wide = inp.entities
    for block in blocks:
        wide = wide.join(block, "npi", "left")
    return wide.select("npi", "label", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in names])


def cosine_features(inp: FeatureInputs, centroids: Centroids) -> DataFrame:
    """The ten cosines of every entity with the centroids."""
    pairs = inp.procedure_pairs()
    matched = pairs.join(inp.codes.select("hcpcs_code"), "hcpcs_code", "left_semi")
    return _per_entity(inp, [
        sim.activity_cosines(pairs, centroids.codes),
        sim.text_cosines(tfidf.term_profiles_from_pairs(matched, centroids.weights), centroids.terms, inp.entities),
        sim.claims_cosine(inp.drug_claim_pairs(), centroids.drugs, inp.drugs)], COSINE_FEATURES)


def count_features(inp: FeatureInputs) -> DataFrame:
    """The twelve totals, counts and shares of every entity."""
    return _per_entity(inp, [
        agg.physician_totals_from_pairs(inp.procedure_pairs()), agg.drug_distinct_counts(inp.drugs),
        agg.generic_share_stats(inp.drugs)], TOTAL_FEATURES + DISTINCT_FEATURES + SHARE_FEATURES)


def _sparse_rows(inp: FeatureInputs) -> DataFrame:
    pairs = inp.procedure_pairs().join(inp.entities, "npi")
    cells = F.explode(F.array(
        F.struct(F.concat(F.lit("services_"), F.col("hcpcs_code")).alias("feature"),
                 F.col("services").alias("value")),
        F.struct(F.concat(F.lit("patients_"), F.col("hcpcs_code")).alias("feature"),
                 F.col("patients").alias("value")),
    )).alias("cell")
    code_rows = pairs.select("npi", "label", cells).select("npi", "label", "cell.feature", "cell.value")
    drug_rows = (inp.drug_claim_pairs().join(inp.entities, "npi")
                 .select("npi", "label",
                         F.concat(F.lit("claims_"), F.col("generic_name")).alias("feature"),
                         F.col("claims").alias("value")))
    return code_rows.unionByName(drug_rows).filter(F.col("value") != 0)


def _as_rows(wide: DataFrame) -> DataFrame:
    names = [c for c in wide.columns if c not in ("npi", "label")]
    return wide.unpivot(["npi", "label"], names, "feature", "value").select("npi", "feature", "value", "label")


def label_free_features(inp: FeatureInputs) -> DataFrame:
    """The matrix without its cosines, which depend on who is in the cohort."""
    return _as_rows(count_features(inp)).unionByName(_sparse_rows(inp))


def with_cosines(plain: DataFrame, cosines: DataFrame) -> DataFrame:
    """The whole matrix out of its two halves."""
    return _as_rows(cosines).unionByName(plain)


def label_free_layout(layout: DataFrame) -> DataFrame:
    """The layout without the cosines, its positions closed up."""
    place = F.row_number().over(Window.orderBy("feature_index")) - 1
    return layout.filter(~F.col("feature").isin(COSINE_FEATURES)).select("feature", place.alias("feature_index"))


def feature_matrix(inp: FeatureInputs, centroids: Centroids | None = None) -> DataFrame:
    """Long-form matrix ``(npi, feature, value, label)``.

    Every entity has its 22 scalar rows (zeros kept, so no entity vanishes);
    per-code and per-drug rows are present only when non-zero.  Cosines are
    against ``centroids``, by default those of the cohort in ``inp``.
    """
    return with_cosines(label_free_features(inp), cosine_features(inp, centroids or fit_centroids(inp)))


def feature_layout(inp: FeatureInputs) -> DataFrame:
    """Position of every feature: activity cosines, per-code services then
    patients (codes ascending), the other scalars, then per-drug claims
    (names ascending).  Only the distinct codes and names are sorted.
    """
    codes = inp.procedure_pairs().select("hcpcs_code").distinct()
    names = inp.drug_claim_pairs().select("generic_name").distinct()
    n_codes = codes.select(F.count(F.lit(1))).scalar()
    code_rank = F.row_number().over(Window.orderBy("hcpcs_code")) - 1
    name_rank = F.row_number().over(Window.orderBy("generic_name")) - 1
    ranked = codes.select("hcpcs_code", code_rank.alias("r"))
    services = ranked.select(F.concat(F.lit("services_"), "hcpcs_code").alias("feature"),
                             (F.lit(len(ACTIVITY_FEATURES)) + F.col("r")).alias("feature_index"))
    patients = ranked.select(F.concat(F.lit("patients_"), "hcpcs_code").alias("feature"),
                             (F.lit(len(ACTIVITY_FEATURES)) + n_codes + F.col("r")).alias("feature_index"))
    tail_start = F.lit(len(ACTIVITY_FEATURES)) + 2 * n_codes
    drugs_start = tail_start + len(TAIL_FEATURES)
    drug_rows = names.select(F.concat(F.lit("claims_"), "generic_name").alias("feature"),
                             (drugs_start + name_rank).alias("feature_index"))
    fixed = inp.procedures.sparkSession.range(1).select(F.inline(F.array(
        *[F.struct(F.lit(f).alias("feature"), F.lit(i).cast("long").alias("feature_index"))
          for i, f in enumerate(ACTIVITY_FEATURES)],
        *[F.struct(F.lit(f).alias("feature"), (tail_start + i).cast("long").alias("feature_index"))
          for i, f in enumerate(TAIL_FEATURES)],
    )))
    return (fixed.unionByName(services).unionByName(patients).unionByName(drug_rows)
            .select("feature", F.col("feature_index").cast("int").alias("feature_index")))


def feature_vectors(matrix: DataFrame, layout: DataFrame, entities: DataFrame) -> DataFrame:
    """One sparse vector per entity as ``(npi, size, indices, values, label)``.

    Each entity collects at most ``22 + 2C + G`` cells -- bounded by the
    vocabularies, not by how many lines the physician has.
    """
    size = layout.select(F.count(F.lit(1))).scalar()
    cells = (matrix.filter(F.col("value") != 0)
             .join(layout, "feature")
             .groupBy("npi")
             .agg(F.array_sort(F.collect_list(F.struct("feature_index", "value"))).alias("cells")))
    return (entities.select("npi", "label").join(cells, "npi", "left")
            .select("npi", size.cast("int").alias("size"),
                    F.coalesce(F.col("cells.feature_index"), F.array().cast("array<int>")).alias("indices"),
                    F.coalesce(F.col("cells.value"), F.array().cast("array<double>")).alias("values"),
                    "label"))


def _vector_schema() -> T.StructType:
    from pyspark.ml.linalg import VectorUDT

    return T.StructType([T.StructField("v", VectorUDT())])


def as_ml_vectors(vectors: DataFrame, features_col: str = "features") -> DataFrame:
    """Turn ``(size, indices, values)`` into an MLlib sparse vector column.

    The struct written here is the storage form of MLlib's vector type
    (type 0 = sparse); a JSON round trip through ``from_json`` with the vector
    type declared yields a trainable column without any Python UDF.
    """
    sparse = F.struct(F.lit(0).cast("byte").alias("type"), F.col("size").alias("size"),
                      F.col("indices").alias("indices"), F.col("values").alias("values"))
    as_json = F.to_json(F.struct(sparse.alias("v")))
    return vectors.select(
        "npi", "label", F.from_json(as_json, _vector_schema()).getField("v").alias(features_col))


def value_of(matrix: DataFrame, feature: str) -> Column:
    return F.sum(F.when(F.col("feature") == feature, F.col("value")).otherwise(F.lit(0.0)))


def export_feature_csv(matrix: DataFrame, entities: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write non-zero features ``(npi, feature, value)`` and labels ``(npi, label)``.

    Both folders are CSV with headers, double-quote quoting and doubled inner
    quotes; both carry npi, so they join without row positions.
    """
    features_path, labels_path = f"{out_dir}/features", f"{out_dir}/labels"
    opts = {"header": "true", "quote": '"', "escape": '"', "quoteAll": "false",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    (matrix.filter(F.col("value") != 0).select("npi", "feature", "value")
     .write.mode("errorifexists").options(**opts).csv(features_path))
    entities.select("npi", "label").write.mode("errorifexists").options(**opts).csv(labels_path)
    return features_path, labels_path


FEATURES_CSV_SCHEMA = T.StructType([
    T.StructField("npi", T.LongType()), T.StructField("feature", T.StringType()),
    T.StructField("value", T.DoubleType())])
LABELS_CSV_SCHEMA = T.StructType([
    T.StructField("npi", T.LongType()), T.StructField("label", T.DoubleType())])


def read_exported(spark, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", "true").option("quote", '"')
            .option("escape", '"').option("mode", "FAILFAST").csv(path))


def _feature_ctes(sampled: bool) -> str:
    """SQL common-table expressions for the matrix: keep, fp, fd, ent, coh,
    then every feature block, ending in ``wide`` and ``sparse``."""
    from cohortlens.operators.labels import _LABELS_CTE
    from cohortlens.operators.tfidf import _TERMS_CTE

    if sampled:
        keep = """
keep AS (SELECT npi, target FROM sample),
fp AS (SELECT * FROM provider_procedures WHERE npi IN (SELECT npi FROM keep)),
fd AS (SELECT * FROM provider_drugs WHERE npi IN (SELECT npi FROM keep)),
ent AS (
  SELECT npi, CASE WHEN target THEN 1.0 ELSE 0.0 END AS label FROM keep
  WHERE npi IN (SELECT npi FROM fp WHERE hcpcs_code IN (SELECT hcpcs_code FROM procedure_codes))
),
coh AS (SELECT npi FROM keep WHERE target),"""
    else:
        keep = """
keep AS (
  SELECT npi, target FROM labels
  WHERE npi IN (SELECT npi FROM provider_procedures WHERE hcpcs_code IN (SELECT hcpcs_code FROM procedure_codes))
),
fp AS (SELECT * FROM provider_procedures WHERE npi IN (SELECT npi FROM keep)),
fd AS (SELECT * FROM provider_drugs WHERE npi IN (SELECT npi FROM keep)),
ent AS (SELECT npi, CASE WHEN target THEN 1.0 ELSE 0.0 END AS label FROM keep),
coh AS (SELECT npi FROM keep WHERE target),"""
    return _LABELS_CTE + "," + keep + _TERMS_CTE + """,
pairs AS (
  SELECT npi, hcpcs_code, sum(line_srvc_cnt) AS s, coalesce(sum(bene_unique_cnt), 0) AS p
  FROM fp GROUP BY npi, hcpcs_code
),
cp AS (SELECT * FROM pairs WHERE npi IN (SELECT npi FROM coh)),
cn AS (SELECT count(DISTINCT npi) AS n FROM cp),
cc AS (
  SELECT c.hcpcs_code, coalesce(sum(cp.s), 0) / greatest(max(cn.n), 1) AS ms,
         coalesce(sum(cp.p), 0) / greatest(max(cn.n), 1) AS mp,
         coalesce(sum(cp.s * cp.p), 0) / greatest(max(cn.n), 1) AS mi
  FROM (SELECT DISTINCT hcpcs_code FROM pairs) c LEFT JOIN cp USING (hcpcs_code) CROSS JOIN cn
  GROUP BY c.hcpcs_code
),
ccn AS (SELECT sqrt(sum(ms * ms)) AS ns, sqrt(sum(mp * mp)) AS np, sqrt(sum(mi * mi)) AS ni FROM cc),
act AS (
  SELECT p.npi,
    CASE WHEN sum(p.s * p.s) > 0 AND max(ns) > 0 THEN sum(p.s * cc.ms) / (sqrt(sum(p.s * p.s)) * max(ns)) ELSE 0 END AS cos_proc_serv,
    CASE WHEN sum(p.p * p.p) > 0 AND max(np) > 0 THEN sum(p.p * cc.mp) / (sqrt(sum(p.p * p.p)) * max(np)) ELSE 0 END AS cos_proc_pat,
    CASE WHEN sum((p.s * p.p) ^ 2) > 0 AND max(ni) > 0 THEN sum(p.s * p.p * cc.mi) / (sqrt(sum((p.s * p.p) ^ 2)) * max(ni)) ELSE 0 END AS cos_proc_avg
  FROM pairs p JOIN cc USING (hcpcs_code) CROSS JOIN ccn GROUP BY p.npi
),
ml AS (SELECT * FROM fp WHERE hcpcs_code IN (SELECT hcpcs_code FROM procedure_codes)),
cl AS (SELECT * FROM ml WHERE npi IN (SELECT npi FROM coh)),
member AS (SELECT npi, sum(line_srvc_cnt) AS S, coalesce(sum(bene_unique_cnt), 0) AS P FROM cl GROUP BY npi),
b AS (SELECT l.npi, w.term, sum(w.weight) AS B FROM cl l JOIN weights w USING (hcpcs_code) GROUP BY l.npi, w.term),
centroid AS (
  SELECT v.term,
         coalesce(sum(b.B * m.S), 0) / greatest((SELECT count(*) FROM member), 1) AS tot,
         coalesce(sum(b.B * CASE WHEN m.P <> 0 THEN m.S / m.P ELSE 0 END), 0) / greatest((SELECT count(*) FROM member), 1) AS avg,
         coalesce(sum(b.B * m.P), 0) / greatest((SELECT count(*) FROM member), 1) AS pat
  FROM vocabulary v LEFT JOIN b ON b.term = v.term LEFT JOIN member m ON m.npi = b.npi
  GROUP BY v.term
),
profiles AS (
  SELECT p.npi, w.term, sum(w.weight * p.line_srvc_cnt) AS tot,
         sum(w.weight * CASE WHEN p.bene_unique_cnt <> 0 THEN p.line_srvc_cnt / p.bene_unique_cnt ELSE 0 END) AS avg
  FROM ml p JOIN weights w USING (hcpcs_code) GROUP BY p.npi, w.term
),
tn AS (SELECT sqrt(sum(tot * tot)) AS nt, sqrt(sum(avg * avg)) AS na, sqrt(sum(pat * pat)) AS npt FROM centroid),
td AS (
  SELECT p.npi, sum(p.tot * c.tot) AS tt, sum(p.avg * c.tot) AS ta, sum(p.tot * c.avg) AS at_,
         sum(p.avg * c.avg) AS aa, sum(p.tot * c.pat) AS pt, sum(p.avg * c.pat) AS pa,
         sum(p.tot * p.tot) AS xt, sum(p.avg * p.avg) AS xa
  FROM profiles p JOIN centroid c USING (term) GROUP BY p.npi
),
txt AS (
  SELECT td.npi,
    CASE WHEN xt > 0 AND nt > 0 THEN tt / (sqrt(xt) * nt) ELSE 0 END AS cos_tt,
    CASE WHEN xa > 0 AND nt > 0 THEN ta / (sqrt(xa) * nt) ELSE 0 END AS cos_ta,
    CASE WHEN xt > 0 AND na > 0 THEN at_ / (sqrt(xt) * na) ELSE 0 END AS cos_at,
    CASE WHEN xa > 0 AND na > 0 THEN aa / (sqrt(xa) * na) ELSE 0 END AS cos_aa,
    CASE WHEN xt > 0 AND npt > 0 THEN pt / (sqrt(xt) * npt) ELSE 0 END AS cos_pt,
    CASE WHEN xa > 0 AND npt > 0 THEN pa / (sqrt(xa) * npt) ELSE 0 END AS cos_pa
  FROM td CROSS JOIN tn
),
tot AS (
  SELECT npi, sum(line_srvc_cnt) AS services, coalesce(sum(bene_unique_cnt), 0) AS patients
  FROM fp GROUP BY npi
),
dpairs AS (
  SELECT npi, generic_name, coalesce(sum(total_claim_count), 0) AS claims
  FROM fd WHERE generic_name IS NOT NULL GROUP BY npi, generic_name
),
dcoh AS (SELECT DISTINCT npi FROM fd WHERE npi IN (SELECT npi FROM coh)),
dcent AS (
  SELECT g.generic_name, coalesce(sum(d.claims), 0) / greatest((SELECT count(*) FROM dcoh), 1) AS m
  FROM (SELECT DISTINCT generic_name FROM dpairs) g
  LEFT JOIN (SELECT * FROM dpairs WHERE npi IN (SELECT npi FROM dcoh)) d USING (generic_name)
  GROUP BY g.generic_name
),
dn AS (SELECT sqrt(sum(m * m)) AS nm FROM dcent),
dcos AS (
  SELECT p.npi, CASE WHEN sum(p.claims ^ 2) > 0 AND max(nm) > 0
                     THEN sum(p.claims * c.m) / (sqrt(sum(p.claims ^ 2)) * max(nm)) ELSE 0 END AS drug_cos_sim
  FROM dpairs p JOIN dcent c USING (generic_name) CROSS JOIN dn GROUP BY p.npi
),
dd AS (
  SELECT npi, count(DISTINCT total_claim_count) AS n_claim_values, count(DISTINCT drug_name) AS n_brands,
         count(DISTINCT generic_name) AS n_generics
  FROM fd GROUP BY npi
),
gs AS (
  SELECT npi, coalesce(sum(c), 0) AS claims_sum, avg(c) AS claims_mean, sum(g) AS is_generic_sum,
         avg(g) AS is_generic_mean, coalesce(sum(g * c), 0) AS generic_claims_sum, avg(g * c) AS generic_claims_mean
  FROM (SELECT npi, total_claim_count AS c,
               CASE WHEN coalesce(drug_name = generic_name, false) THEN 1.0 ELSE 0.0 END AS g FROM fd)
  GROUP BY npi
),
wide AS (
  SELECT e.npi, e.label,
    coalesce(act.cos_proc_serv, 0) AS cos_proc_serv, coalesce(act.cos_proc_pat, 0) AS cos_proc_pat,
    coalesce(act.cos_proc_avg, 0) AS cos_proc_avg,
    coalesce(txt.cos_tt, 0) AS cos_tt, coalesce(txt.cos_ta, 0) AS cos_ta, coalesce(txt.cos_at, 0) AS cos_at,
    coalesce(txt.cos_aa, 0) AS cos_aa, coalesce(txt.cos_pt, 0) AS cos_pt, coalesce(txt.cos_pa, 0) AS cos_pa,
    coalesce(tot.services, 0) AS services, coalesce(tot.patients, 0) AS patients,
    CASE WHEN coalesce(tot.patients, 0) <> 0 THEN tot.services / tot.patients ELSE 0 END AS services_per_patient,
    coalesce(dcos.drug_cos_sim, CASE WHEN e.npi IN (SELECT npi FROM fd) THEN 0 END, 0) AS drug_cos_sim,
    CAST(coalesce(dd.n_claim_values, 0) AS DOUBLE) AS n_claim_values,
    CAST(coalesce(dd.n_brands, 0) AS DOUBLE) AS n_brands, CAST(coalesce(dd.n_generics, 0) AS DOUBLE) AS n_generics,
    coalesce(gs.claims_sum, 0) AS claims_sum, coalesce(gs.claims_mean, 0) AS claims_mean,
    coalesce(gs.is_generic_sum, 0) AS is_generic_sum, coalesce(gs.is_generic_mean, 0) AS is_generic_mean,
    coalesce(gs.generic_claims_sum, 0) AS generic_claims_sum, coalesce(gs.generic_claims_mean, 0) AS generic_claims_mean
  FROM ent e LEFT JOIN act USING (npi) LEFT JOIN txt USING (npi) LEFT JOIN tot USING (npi)
  LEFT JOIN dcos USING (npi) LEFT JOIN dd USING (npi) LEFT JOIN gs USING (npi)
),
sparse AS (
  SELECT p.npi, 'services_' || p.hcpcs_code AS feature, p.s AS value, e.label FROM pairs p JOIN ent e USING (npi) WHERE p.s <> 0
  UNION ALL
  SELECT p.npi, 'patients_' || p.hcpcs_code, p.p, e.label FROM pairs p JOIN ent e USING (npi) WHERE p.p <> 0
  UNION ALL
  SELECT d.npi, 'claims_' || d.generic_name, d.claims, e.label FROM dpairs d JOIN ent e USING (npi) WHERE d.claims <> 0
)
"""


def _training_cosines_sql(names: list[str]) -> str:
    """Cosines with centroids of the positives that the holdout leaves for training."""
    everyone, training = "coh AS (SELECT npi FROM keep WHERE target),", """held AS (
  SELECT npi, row_number() OVER (ORDER BY md5('25:holdout:' || CAST(npi AS VARCHAR)), npi) - 1 AS place FROM ent
),
coh AS (
  SELECT npi FROM ent JOIN held USING (npi)
  WHERE label = 1.0 AND place >= ceil(0.1 * (SELECT count(*) FROM ent))
),"""
    return f"WITH {_feature_ctes(True).replace(everyone, training)} SELECT npi, {', '.join(names)} FROM wide"


TRAINING_COHORT_COSINES_SQL = _training_cosines_sql(ACTIVITY_FEATURES + CLAIMS_COSINE_FEATURES)
TRAINING_COHORT_TEXT_COSINES_SQL = _training_cosines_sql(TEXT_FEATURES)


def _matrix_sql(sampled: bool) -> str:
    cols = ", ".join(SCALAR_FEATURES)
    return "WITH " + _feature_ctes(sampled) + f""",
scal AS (UNPIVOT (SELECT npi, label, {cols} FROM wide) ON {cols} INTO NAME feature VALUE value)
SELECT npi, feature, CAST(value AS DOUBLE) AS value, label FROM scal
UNION ALL
SELECT npi, feature, value, label FROM sparse
"""


SPECIALTY_FEATURE_MATRIX_SQL = _matrix_sql(True)
ALL_PHYSICIAN_FEATURES_SQL = _matrix_sql(False)


def _layout_sql() -> str:
    head = " UNION ALL ".join(f"SELECT '{f}' AS feature, {i} AS feature_index"
                              for i, f in enumerate(ACTIVITY_FEATURES))
    tail = " UNION ALL ".join(
        f"SELECT '{f}', {len(ACTIVITY_FEATURES)} + 2 * (SELECT count(*) FROM codes) + {i}"
        for i, f in enumerate(TAIL_FEATURES))
    return "WITH " + _feature_ctes(True) + f""",
codes AS (SELECT hcpcs_code, row_number() OVER (ORDER BY hcpcs_code) - 1 AS r FROM (SELECT DISTINCT hcpcs_code FROM fp)),
names AS (SELECT generic_name, row_number() OVER (ORDER BY generic_name) - 1 AS r
          FROM (SELECT DISTINCT generic_name FROM fd WHERE generic_name IS NOT NULL)),
layout AS (
  {head} UNION ALL {tail}
  UNION ALL SELECT 'services_' || hcpcs_code, {len(ACTIVITY_FEATURES)} + r FROM codes
  UNION ALL SELECT 'patients_' || hcpcs_code, {len(ACTIVITY_FEATURES)} + (SELECT count(*) FROM codes) + r FROM codes
  UNION ALL SELECT 'claims_' || generic_name,
                   {len(SCALAR_FEATURES)} + 2 * (SELECT count(*) FROM codes) + r FROM names
)
SELECT feature, CAST(feature_index AS INTEGER) AS feature_index FROM layout
"""


FEATURE_LAYOUT_SQL = _layout_sql()
