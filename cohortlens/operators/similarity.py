"""Cohort centroids and cosine similarities over long-form vectors.

A vector is a set of rows ``(key, dim, value...)``; a missing row is 0.  A
cosine needs, per key, the dot product with the centroid and the key's own
squared norm: one join on ``dim`` and one hash aggregation on ``key``.  The
centroid has one row per dimension (codes, terms or drug names), so adaptive
execution sees its exact size after its aggregation and broadcasts it when
small; otherwise the join stays a shuffle join with skew splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _cosine(dot: Column, xx: Column, m_norm: Column) -> Column:
    ok = (xx > 0) & (m_norm > 0)
    return F.when(ok, dot / (F.sqrt(xx) * m_norm)).otherwise(F.lit(0.0))


def cosine_scores(vectors: DataFrame, centroid: DataFrame, key: str, dim: str,
                  pairs: list[tuple[str, str, str]]) -> DataFrame:
    """Cosine of each key's vector with a centroid, for several measures at once.

    ``pairs`` lists ``(vector_column, centroid_column, output_name)``.  Norms
    cover whole vectors; the score is 0 when either norm is 0.  Keys without
    vector rows get no row; callers left-join the scores onto their entities.
    """
    m_cols = sorted({m for _, m, _ in pairs})
    renamed = centroid.select(dim, *[F.col(m).alias(f"_m_{m}") for m in m_cols])
    joined = vectors.join(renamed, dim, "left")
    aggs = []
    for x, m, out in pairs:
        mv = F.coalesce(F.col(f"_m_{m}"), F.lit(0.0))
        aggs.append(F.sum(F.col(x) * mv).alias(f"_dot_{out}"))
        aggs.append(F.sum(F.col(x) * F.col(x)).alias(f"_xx_{out}"))
    per_key = joined.groupBy(key).agg(*aggs)
    norms = {m: centroid.select(F.sqrt(F.sum(F.col(m) * F.col(m)))).scalar() for m in m_cols}
    return per_key.select(key, *[
        _cosine(F.col(f"_dot_{out}"), F.col(f"_xx_{out}"), F.coalesce(norms[m], F.lit(0.0))).alias(out)
        for _, m, out in pairs])


def _mean_over(n: Column, c: Column) -> Column:
    return F.when(n > 0, F.coalesce(c, F.lit(0.0)) / n).otherwise(F.lit(0.0))


def cohort_code_centroid(pair_sums: DataFrame, cohort: DataFrame) -> DataFrame:
    """Mean cohort vector over codes for services, patients and their product.

    The mean is over the cohort members with at least one line, absent codes
    counting 0.  One row per code in ``pair_sums``, zeros included.
    """
    members = pair_sums.join(cohort.select("npi"), "npi", "left_semi")
    n = members.select(F.count_distinct("npi")).scalar()
    sums = members.groupBy("hcpcs_code").agg(
        F.sum("services").alias("s"), F.sum("patients").alias("p"),
        F.sum(F.col("services") * F.col("patients")).alias("i"))
    return (pair_sums.select("hcpcs_code").distinct().join(sums, "hcpcs_code", "left")
            .select("hcpcs_code",
                    _mean_over(n, F.col("s")).alias("services_mean"),
                    _mean_over(n, F.col("p")).alias("patients_mean"),
                    _mean_over(n, F.col("i")).alias("interaction_mean")))


_PAIRS_CTE = """
pairs AS (
  SELECT npi, hcpcs_code, sum(line_srvc_cnt) AS services,
         coalesce(sum(bene_unique_cnt), 0) AS patients
  FROM provider_procedures GROUP BY npi, hcpcs_code
),
cohort_pairs AS (
  SELECT * FROM pairs WHERE npi IN (SELECT npi FROM physicians WHERE specialty = 'Cardiology')
),
code_centroid AS (
  SELECT c.hcpcs_code,
         coalesce(sum(cp.services), 0) / greatest((SELECT count(DISTINCT npi) FROM cohort_pairs), 1) AS services_mean,
         coalesce(sum(cp.patients), 0) / greatest((SELECT count(DISTINCT npi) FROM cohort_pairs), 1) AS patients_mean,
         coalesce(sum(cp.services * cp.patients), 0) / greatest((SELECT count(DISTINCT npi) FROM cohort_pairs), 1) AS interaction_mean
  FROM (SELECT DISTINCT hcpcs_code FROM pairs) c LEFT JOIN cohort_pairs cp USING (hcpcs_code)
  GROUP BY c.hcpcs_code
)
"""

COHORT_CODE_CENTROID_SQL = "WITH " + _PAIRS_CTE + "SELECT * FROM code_centroid"


def activity_cosines(pair_sums: DataFrame, centroid: DataFrame) -> DataFrame:
    """Per npi: cosines of services, patients and their product with the centroid."""
    vectors = pair_sums.withColumn("interaction", F.col("services") * F.col("patients"))
    return cosine_scores(vectors, centroid, "npi", "hcpcs_code", [
        ("services", "services_mean", "cos_proc_serv"),
        ("patients", "patients_mean", "cos_proc_pat"),
        ("interaction", "interaction_mean", "cos_proc_avg"),
    ])


ACTIVITY_COSINES_SQL = "WITH " + _PAIRS_CTE + """,
m AS (SELECT sqrt(sum(services_mean ^ 2)) AS ns, sqrt(sum(patients_mean ^ 2)) AS np,
             sqrt(sum(interaction_mean ^ 2)) AS ni FROM code_centroid),
d AS (
  SELECT p.npi,
         sum(p.services * c.services_mean) AS ds, sum(p.services ^ 2) AS xs,
         sum(p.patients * c.patients_mean) AS dp, sum(p.patients ^ 2) AS xp,
         sum(p.services * p.patients * c.interaction_mean) AS di, sum((p.services * p.patients) ^ 2) AS xi
  FROM pairs p JOIN code_centroid c USING (hcpcs_code) GROUP BY p.npi
)
SELECT npi,
  CASE WHEN xs > 0 AND ns > 0 THEN ds / (sqrt(xs) * ns) ELSE 0 END AS cos_proc_serv,
  CASE WHEN xp > 0 AND np > 0 THEN dp / (sqrt(xp) * np) ELSE 0 END AS cos_proc_pat,
  CASE WHEN xi > 0 AND ni > 0 THEN di / (sqrt(xi) * ni) ELSE 0 END AS cos_proc_avg
FROM d, m
"""


def leave_one_out_activity_cosines(pair_sums: DataFrame, cohort: DataFrame) -> DataFrame:
    """Activity cosines where each cohort member is left out of its own centroid.

    With T the cohort sum vector and x a member's vector, the member's
    centroid is (T - x) / (n - 1), and its cosine that of x and T - x.  The
    difference is taken code by code, so one member may hold almost all of T;
    codes that the member doesn't bill add their share of |T|^2.
    Members score 0 when n = 1; non-members use the full centroid.
    """
    vectors = pair_sums.withColumn("interaction", F.col("services") * F.col("patients"))
    members_pairs = vectors.join(cohort.select("npi"), "npi", "left_semi")
    n = members_pairs.select(F.count_distinct("npi")).scalar()
    totals = members_pairs.groupBy("hcpcs_code").agg(
        F.sum("services").alias("t_services"), F.sum("patients").alias("t_patients"),
        F.sum("interaction").alias("t_interaction"))
    measures = ["services", "patients", "interaction"]
    tt = {m: totals.select(F.sum(F.col(f"t_{m}") * F.col(f"t_{m}"))).scalar() for m in measures}
    n_codes = totals.select(F.count(F.lit(1))).scalar()
    aggs = [F.count("t_services").alias("shared")]
    for m in measures:
        x, t = F.col(m), F.coalesce(F.col(f"t_{m}"), F.lit(0.0))
        aggs += [F.sum(x * t).alias(f"xt_{m}"), F.sum(x * x).alias(f"xx_{m}"), F.sum(t * t).alias(f"tt_{m}"),
                 F.sum(x * (t - x)).alias(f"xr_{m}"), F.sum((t - x) * (t - x)).alias(f"rr_{m}")]
    per_npi = (vectors.join(totals, "hcpcs_code", "left").groupBy("npi").agg(*aggs)
               .join(cohort.select("npi", F.lit(True).alias("member")), "npi", "left"))
    outs = {"services": "cos_proc_serv", "patients": "cos_proc_pat", "interaction": "cos_proc_avg"}
    cols = []
    for m in measures:
        xt, xx, t2 = F.col(f"xt_{m}"), F.col(f"xx_{m}"), F.coalesce(tt[m], F.lit(0.0))
        full = _cosine(xt, xx, F.sqrt(t2))
        others = F.when(F.col("shared") < n_codes, F.greatest(t2 - F.col(f"tt_{m}"), F.lit(0.0))).otherwise(0.0)
        rest = F.sqrt(F.col(f"rr_{m}") + others)
        loo = F.when(n > 1, _cosine(F.col(f"xr_{m}"), xx, rest)).otherwise(F.lit(0.0))
        cols.append(F.when(F.coalesce(F.col("member"), F.lit(False)), loo).otherwise(full).alias(outs[m]))
    return per_npi.select("npi", *cols)


LEAVE_ONE_OUT_ACTIVITY_COSINES_SQL = """
WITH pairs AS (
  SELECT npi, hcpcs_code, sum(line_srvc_cnt) AS s, coalesce(sum(bene_unique_cnt), 0) AS p
  FROM provider_procedures GROUP BY npi, hcpcs_code
),
v AS (SELECT npi, hcpcs_code, s, p, s * p AS i FROM pairs),
members AS (SELECT DISTINCT npi FROM v WHERE npi IN (SELECT npi FROM physicians WHERE specialty = 'Cardiology')),
n AS (SELECT count(*) AS n FROM members),
t AS (SELECT hcpcs_code, sum(s) AS ts, sum(p) AS tp, sum(i) AS ti FROM v WHERE npi IN (SELECT npi FROM members) GROUP BY hcpcs_code),
codes AS (SELECT DISTINCT hcpcs_code FROM v),
-- each member's own centroid (T - x) / (n - 1), over every code
mc AS (
  SELECT m.npi, c.hcpcs_code,
         (coalesce(t.ts, 0) - coalesce(x.s, 0)) AS ms,
         (coalesce(t.tp, 0) - coalesce(x.p, 0)) AS mp,
         (coalesce(t.ti, 0) - coalesce(x.i, 0)) AS mi,
         coalesce(x.s, 0) AS xs, coalesce(x.p, 0) AS xp, coalesce(x.i, 0) AS xi
  FROM members m CROSS JOIN codes c
  LEFT JOIN t ON t.hcpcs_code = c.hcpcs_code
  LEFT JOIN v x ON x.npi = m.npi AND x.hcpcs_code = c.hcpcs_code
),
loo AS (
  SELECT npi,
    CASE WHEN (SELECT n FROM n) > 1 AND sum(xs*xs) > 0 AND sum(ms*ms) > 0 THEN sum(xs*ms) / sqrt(sum(xs*xs) * sum(ms*ms)) ELSE 0 END AS cos_proc_serv,
    CASE WHEN (SELECT n FROM n) > 1 AND sum(xp*xp) > 0 AND sum(mp*mp) > 0 THEN sum(xp*mp) / sqrt(sum(xp*xp) * sum(mp*mp)) ELSE 0 END AS cos_proc_pat,
    CASE WHEN (SELECT n FROM n) > 1 AND sum(xi*xi) > 0 AND sum(mi*mi) > 0 THEN sum(xi*mi) / sqrt(sum(xi*xi) * sum(mi*mi)) ELSE 0 END AS cos_proc_avg
  FROM mc GROUP BY npi
),
nt AS (SELECT sum(ts*ts) AS a, sum(tp*tp) AS b, sum(ti*ti) AS c FROM t),
full_scores AS (
  SELECT v.npi,
    CASE WHEN sum(v.s*v.s) > 0 AND max(nt.a) > 0 THEN sum(v.s * coalesce(t.ts, 0)) / sqrt(sum(v.s*v.s) * max(nt.a)) ELSE 0 END AS cos_proc_serv,
    CASE WHEN sum(v.p*v.p) > 0 AND max(nt.b) > 0 THEN sum(v.p * coalesce(t.tp, 0)) / sqrt(sum(v.p*v.p) * max(nt.b)) ELSE 0 END AS cos_proc_pat,
    CASE WHEN sum(v.i*v.i) > 0 AND max(nt.c) > 0 THEN sum(v.i * coalesce(t.ti, 0)) / sqrt(sum(v.i*v.i) * max(nt.c)) ELSE 0 END AS cos_proc_avg
  FROM v LEFT JOIN t USING (hcpcs_code) CROSS JOIN nt
  WHERE v.npi NOT IN (SELECT npi FROM members)
  GROUP BY v.npi
)
SELECT * FROM loo UNION ALL SELECT * FROM full_scores
"""


def cohort_drug_centroid(drug_pairs: DataFrame, drugs: DataFrame, cohort: DataFrame) -> DataFrame:
    """Mean cohort claims per generic name over every name anyone prescribes.

    The mean is over cohort members with at least one drug line (even lines
    without a generic name); names the cohort never prescribes get 0.
    """
    n = drugs.join(cohort.select("npi"), "npi", "left_semi").select(F.count_distinct("npi")).scalar()
    sums = (drug_pairs.join(cohort.select("npi"), "npi", "left_semi")
            .groupBy("generic_name").agg(F.sum("claims").alias("c")))
    return (drug_pairs.select("generic_name").distinct().join(sums, "generic_name", "left")
            .select("generic_name", _mean_over(n, F.col("c")).alias("claims_mean")))


_DRUG_CTE = """
dpairs AS (
  SELECT npi, generic_name, coalesce(sum(total_claim_count), 0) AS claims
  FROM provider_drugs WHERE generic_name IS NOT NULL GROUP BY npi, generic_name
),
dcohort AS (
  SELECT DISTINCT npi FROM provider_drugs
  WHERE npi IN (SELECT npi FROM physicians WHERE specialty = 'Cardiology')
),
drug_centroid AS (
  SELECT g.generic_name,
         coalesce(sum(d.claims), 0) / greatest((SELECT count(*) FROM dcohort), 1) AS claims_mean
  FROM (SELECT DISTINCT generic_name FROM dpairs) g
  LEFT JOIN (SELECT * FROM dpairs WHERE npi IN (SELECT npi FROM dcohort)) d USING (generic_name)
  GROUP BY g.generic_name
)
"""

COHORT_DRUG_CENTROID_SQL = "WITH " + _DRUG_CTE + "SELECT * FROM drug_centroid"


def claims_cosine(drug_pairs: DataFrame, centroid: DataFrame, prescribers: DataFrame) -> DataFrame:
    """Per prescriber: cosine of claims per generic name with the centroid.

    Prescribers whose lines all lack a generic name score 0.
    """
    scores = cosine_scores(drug_pairs, centroid, "npi", "generic_name",
                           [("claims", "claims_mean", "drug_cos_sim")])
    return (prescribers.select("npi").distinct().join(scores, "npi", "left")
            .select("npi", F.coalesce(F.col("drug_cos_sim"), F.lit(0.0)).alias("drug_cos_sim")))


CLAIMS_COSINE_SQL = "WITH " + _DRUG_CTE + """,
m AS (SELECT sqrt(sum(claims_mean ^ 2)) AS nm FROM drug_centroid),
d AS (
  SELECT p.npi, sum(p.claims * c.claims_mean) AS dot, sum(p.claims ^ 2) AS xx
  FROM dpairs p JOIN drug_centroid c USING (generic_name) GROUP BY p.npi
)
SELECT n.npi, coalesce(CASE WHEN d.xx > 0 AND m.nm > 0 THEN d.dot / (sqrt(d.xx) * m.nm) ELSE 0 END, 0) AS drug_cos_sim
FROM (SELECT DISTINCT npi FROM provider_drugs) n LEFT JOIN d USING (npi) CROSS JOIN m
"""


def text_cosines(profiles: DataFrame, centroids: DataFrame, entities: DataFrame) -> DataFrame:
    """Six cosines of the ``tot``/``avg`` profiles with the Tot, Avg, Pat centroids.

    ``entities`` are the physicians with at least one matched line; those
    whose profile is empty score 0.  The centroid has one row per vocabulary
    term, so its size is bounded by the vocabulary cap and it is broadcast.
    """
    cent = centroids.select("term", F.col("tot").alias("c_tot"), F.col("avg").alias("c_avg"),
                            F.col("pat").alias("c_pat"))
    scores = cosine_scores(profiles, F.broadcast(cent), "npi", "term", [
        ("tot", "c_tot", "cos_tt"), ("avg", "c_tot", "cos_ta"),
        ("tot", "c_avg", "cos_at"), ("avg", "c_avg", "cos_aa"),
        ("tot", "c_pat", "cos_pt"), ("avg", "c_pat", "cos_pa"),
    ])
    names = ["cos_tt", "cos_ta", "cos_at", "cos_aa", "cos_pt", "cos_pa"]
    return (entities.select("npi").distinct().join(scores, "npi", "left")
            .select("npi", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in names]))


def specialty_centroid_similarity(pair_sums: DataFrame, physicians: DataFrame) -> DataFrame:
    """Cosine of every physician's services vector with every specialty's mean.

    Specialty centroids are means over members with lines, held as one row per
    code with an array of all specialties' means.  That table is bounded by the
    codes and specialties, so it goes to where each physician's pair sums are,
    and all dot products of a physician come out of one aggregation.  ``rank`` is
    1 + the number of specialties scoring higher for that physician.
    """
    members = (physicians.filter(F.col("specialty").isNotNull())
               .select("npi", "specialty").distinct())
    member_pairs = pair_sums.join(members, "npi")
    n_members = member_pairs.groupBy("specialty").agg(F.count_distinct("npi").alias("n"))
    centroid = (member_pairs.groupBy("specialty", "hcpcs_code").agg(F.sum("services").alias("s"))
                .join(n_members, "specialty")
                .select("specialty", "hcpcs_code", (F.col("s") / F.col("n")).alias("m"))).checkpoint()
    norms = centroid.groupBy("specialty").agg(F.sqrt(F.sum(F.col("m") * F.col("m"))).alias("mn")).orderBy("specialty").collect()
    if not norms:
        return pair_sums.limit(0).select("npi", F.lit("").alias("specialty"), F.lit(0.0).alias("similarity"), F.lit(0).alias("rank"))
    names = F.array(*[F.lit(r["specialty"]) for r in norms])
    means = centroid.groupBy("hcpcs_code").agg(F.map_from_entries(F.collect_list(F.struct("specialty", "m"))).alias("by_name")).select(
        "hcpcs_code", F.transform(names, lambda name: F.coalesce(F.col("by_name")[name], F.lit(0.0))).alias("means"))
    entities = pair_sums.join(physicians.select("npi"), "npi", "left_semi").select("npi", "hcpcs_code", "services")
    services = F.col("services")
    dots = (entities.repartition("npi").join(F.broadcast(means), "hcpcs_code", "left").groupBy("npi")
            .agg(F.sum(services * services).alias("xx"),
                 *[F.coalesce(F.sum(services * F.col("means")[i]), F.lit(0.0)).alias(f"dot_{i}") for i in range(len(norms))]))
    scores = F.array(*[_cosine(F.col(f"dot_{i}"), F.col("xx"), F.lit(r["mn"])) for i, r in enumerate(norms)])
    ranked = dots.select("npi", scores.alias("scores")).select("npi", "scores", F.sort_array("scores", asc=False).alias("best"))
    return ranked.select("npi", "best", F.explode(F.arrays_zip(names.alias("specialty"), F.col("scores").alias("similarity"))).alias("s")).select(
        "npi", "s.specialty", "s.similarity", F.array_position("best", F.col("s.similarity")).cast("int").alias("rank"))


SPECIALTY_CENTROID_SIMILARITY_SQL = """
WITH pairs AS (
  SELECT npi, hcpcs_code, sum(line_srvc_cnt) AS s FROM provider_procedures GROUP BY npi, hcpcs_code
),
members AS (SELECT DISTINCT npi, specialty FROM physicians WHERE specialty IS NOT NULL),
mp AS (SELECT m.specialty, p.* FROM pairs p JOIN members m USING (npi)),
nm AS (SELECT specialty, count(DISTINCT npi) AS n FROM mp GROUP BY specialty),
cent AS (SELECT specialty, hcpcs_code, sum(s) / max(n) AS m FROM mp JOIN nm USING (specialty) GROUP BY specialty, hcpcs_code),
cn AS (SELECT specialty, sqrt(sum(m * m)) AS mn FROM cent GROUP BY specialty),
ent AS (SELECT * FROM pairs WHERE npi IN (SELECT npi FROM physicians)),
xn AS (SELECT npi, sqrt(sum(s * s)) AS xn FROM ent GROUP BY npi),
dots AS (SELECT e.npi, c.specialty, sum(e.s * c.m) AS dot FROM ent e JOIN cent c USING (hcpcs_code) GROUP BY e.npi, c.specialty),
scored AS (
  SELECT x.npi, cn.specialty,
         CASE WHEN x.xn > 0 AND cn.mn > 0 THEN coalesce(d.dot, 0) / (x.xn * cn.mn) ELSE 0 END AS similarity
  FROM xn x CROSS JOIN cn LEFT JOIN dots d ON d.npi = x.npi AND d.specialty = cn.specialty
)
SELECT npi, specialty, similarity,
       CAST(rank() OVER (PARTITION BY npi ORDER BY similarity DESC) AS INTEGER) AS rank
FROM scored
"""


def _text_cosines_sql() -> str:
    from cohortlens.operators.tfidf import _COHORT_TERMS_CTE

    return "WITH " + _COHORT_TERMS_CTE + """,
profiles AS (
  SELECT p.npi, w.term, sum(w.weight * p.line_srvc_cnt) AS tot,
         sum(w.weight * CASE WHEN p.bene_unique_cnt <> 0 THEN p.line_srvc_cnt / p.bene_unique_cnt ELSE 0 END) AS avg
  FROM provider_procedures p JOIN weights w USING (hcpcs_code) GROUP BY p.npi, w.term
),
entities AS (
  SELECT DISTINCT npi FROM provider_procedures WHERE hcpcs_code IN (SELECT hcpcs_code FROM procedure_codes)
),
cn AS (SELECT sqrt(sum(tot * tot)) AS nt, sqrt(sum(avg * avg)) AS na, sqrt(sum(pat * pat)) AS np FROM centroid),
d AS (
  SELECT p.npi,
    sum(p.tot * c.tot) AS tt, sum(p.avg * c.tot) AS ta, sum(p.tot * c.avg) AS at_,
    sum(p.avg * c.avg) AS aa, sum(p.tot * c.pat) AS pt, sum(p.avg * c.pat) AS pa,
    sum(p.tot * p.tot) AS xt, sum(p.avg * p.avg) AS xa
  FROM profiles p JOIN centroid c USING (term) GROUP BY p.npi
)
SELECT e.npi,
  coalesce(CASE WHEN xt > 0 AND nt > 0 THEN tt / (sqrt(xt) * nt) ELSE 0 END, 0) AS cos_tt,
  coalesce(CASE WHEN xa > 0 AND nt > 0 THEN ta / (sqrt(xa) * nt) ELSE 0 END, 0) AS cos_ta,
  coalesce(CASE WHEN xt > 0 AND na > 0 THEN at_ / (sqrt(xt) * na) ELSE 0 END, 0) AS cos_at,
  coalesce(CASE WHEN xa > 0 AND na > 0 THEN aa / (sqrt(xa) * na) ELSE 0 END, 0) AS cos_aa,
  coalesce(CASE WHEN xt > 0 AND np > 0 THEN pt / (sqrt(xt) * np) ELSE 0 END, 0) AS cos_pt,
  coalesce(CASE WHEN xa > 0 AND np > 0 THEN pa / (sqrt(xa) * np) ELSE 0 END, 0) AS cos_pa
FROM entities e LEFT JOIN d USING (npi) CROSS JOIN cn
"""


TEXT_COSINES_SQL = _text_cosines_sql()
