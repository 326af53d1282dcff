"""TF-IDF vectors of procedure descriptions and the term profiles built on them.

Vectors stay in long form, ``(hcpcs_code, term, weight)``, so sparsity is
kept and no column is named after data.  The lookup is a dimension table
(its size does not grow with the fact tables) and the vocabulary is capped,
so the weight table is bounded by ``codes x cap``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import letters_only, safe_ratio, term_tokens
from cohortlens.operators.aggregates import by_physician, procedure_pair_stats

VOCABULARY_CAP = 700
MIN_DOCUMENT_FREQUENCY = 3


def description_letters_only(codes: DataFrame) -> DataFrame:
    """Optional cleaning: lower-case, every character outside a-z to one space."""
    return codes.select("hcpcs_code", letters_only("description").alias("clean"))


DESCRIPTION_LETTERS_ONLY_SQL = """
SELECT hcpcs_code, regexp_replace(lower(description), '[^a-z]', ' ', 'g') AS clean
FROM procedure_codes
"""


def code_term_counts(codes: DataFrame, text_col: str = "description") -> DataFrame:
    """Occurrences of each term in each code's text: ``(hcpcs_code, term, n)``."""
    return (codes.select("hcpcs_code", F.explode(term_tokens(text_col)).alias("term"))
            .groupBy("hcpcs_code", "term").agg(F.count(F.lit(1)).alias("n")))


def description_term_counts(codes: DataFrame) -> DataFrame:
    """Per term: total occurrences ``tf`` and number of codes containing it ``df``."""
    return code_term_counts(codes).groupBy("term").agg(
        F.sum("n").alias("tf"), F.count(F.lit(1)).alias("df"))


_TERMS_CTE = r"""
code_terms AS (
  SELECT hcpcs_code, term, count(*) AS n
  FROM (SELECT hcpcs_code,
               unnest(regexp_extract_all(lower(description), '[\p{L}\p{N}_]{2,}')) AS term
        FROM procedure_codes)
  GROUP BY hcpcs_code, term
),
term_counts AS (
  SELECT term, sum(n) AS tf, count(*) AS df FROM code_terms GROUP BY term
),
vocabulary AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, tf, df,
         ln((1 + (SELECT count(*) FROM procedure_codes)) / (1 + df)) + 1 AS idf
  FROM (SELECT * FROM term_counts WHERE df >= 3 ORDER BY tf DESC, term LIMIT 700)
),
weights AS (
  SELECT c.hcpcs_code, c.term, c.n * v.idf / sqrt(sum((c.n * v.idf) ^ 2) OVER (PARTITION BY c.hcpcs_code)) AS weight
  FROM code_terms c JOIN vocabulary v USING (term)
)
"""

DESCRIPTION_TERM_COUNTS_SQL = "WITH " + _TERMS_CTE + "SELECT term, tf, df FROM term_counts"


def description_vocabulary(codes: DataFrame, cap: int = VOCABULARY_CAP,
                           min_df: int = MIN_DOCUMENT_FREQUENCY) -> DataFrame:
    """The ``cap`` most frequent terms with ``df >= min_df`` and their smoothed idf.

    Ties in frequency go to the smaller term (code-point order);
    ``term_index`` numbers the kept terms alphabetically from 0, and
    ``idf = ln((1 + N) / (1 + df)) + 1`` with N the number of lookup rows.
    The global sort runs over distinct terms of the lookup only.
    """
    n_codes = codes.select(F.count(F.lit(1))).scalar()
    kept = (description_term_counts(codes)
            .filter(F.col("df") >= min_df)
            .orderBy(F.desc("tf"), F.asc("term"))
            .limit(cap))
    return kept.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_index"),
        "tf", "df",
        (F.log((F.lit(1) + n_codes) / (F.lit(1) + F.col("df"))) + F.lit(1.0)).alias("idf"),
    )


DESCRIPTION_VOCABULARY_SQL = "WITH " + _TERMS_CTE + "SELECT term, term_index, tf, df, idf FROM vocabulary"


def code_tfidf(codes: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """L2-normalised TF-IDF weight per (code, kept term); zero weights are absent."""
    vocab = vocabulary if vocabulary is not None else description_vocabulary(codes)
    raw = (code_term_counts(codes)
           .join(F.broadcast(vocab.select("term", "idf")), "term")  # at most `cap` rows
           .withColumn("raw", F.col("n") * F.col("idf")))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("hcpcs_code")))
    return raw.select("hcpcs_code", "term", (F.col("raw") / norm).alias("weight"))


CODE_TFIDF_SQL = "WITH " + _TERMS_CTE + "SELECT hcpcs_code, term, weight FROM weights"


def matched_lines(procedures: DataFrame, codes: DataFrame) -> DataFrame:
    """Billed lines whose code exactly matches a lookup code."""
    return procedures.join(codes.select("hcpcs_code"), "hcpcs_code", "left_semi")


def physician_term_profiles(procedures: DataFrame, weights: DataFrame) -> DataFrame:
    """Usage-weighted term vectors ``tot`` and ``avg`` per physician.

    ``tot(npi, t) = sum_r w(code_r, t) * services_r`` and ``avg`` uses the
    per-line ratio services / patients (0 when patients is NULL or 0).
    """
    return term_profiles_from_pairs(procedure_pair_stats(procedures), weights)


def term_profiles_from_pairs(pair_stats: DataFrame, weights: DataFrame) -> DataFrame:
    """Term profiles from per-(npi, code) sums.

    Exact, because a line's weight depends on its code only; the fan-out to
    terms then runs over pair sums rather than over lines.  A physician has many
    more terms than codes, so only the pair sums are shuffled; the weights, bounded
    by the lookup, are broadcast to them.
    """
    return (by_physician(pair_stats).join(F.broadcast(weights), "hcpcs_code")
            .groupBy("npi", "term")
            .agg(F.sum(F.col("weight") * F.col("services")).alias("tot"),
                 F.sum(F.col("weight") * F.col("ratio_sum")).alias("avg")))


PHYSICIAN_TERM_PROFILES_SQL = "WITH " + _TERMS_CTE + """
SELECT p.npi, w.term, sum(w.weight * p.line_srvc_cnt) AS tot,
       sum(w.weight * CASE WHEN p.bene_unique_cnt <> 0 THEN p.line_srvc_cnt / p.bene_unique_cnt ELSE 0 END) AS avg
FROM provider_procedures p JOIN weights w USING (hcpcs_code)
GROUP BY p.npi, w.term
"""


def cohort_term_centroids(matched: DataFrame, weights: DataFrame, vocabulary: DataFrame,
                          cohort: DataFrame) -> DataFrame:
    """Cohort term profiles Tot, Avg and Pat, one row per vocabulary term.

    For cohort member e over its matched lines: B(e,t) sums the code weights,
    S(e) and P(e) sum services and patients (lines of codes without kept
    terms included).  Tot = mean_e B*S, Avg = mean_e B*S/P (0 when P = 0),
    Pat = mean_e B*P, the mean taken over the n members with matched lines.
    """
    lines = matched.join(cohort.select("npi"), "npi", "left_semi")
    return cohort_term_centroids_from_pairs(procedure_pair_stats(lines), weights, vocabulary, cohort)


def cohort_term_centroids_from_pairs(matched_pairs: DataFrame, weights: DataFrame,
                                     vocabulary: DataFrame, cohort: DataFrame) -> DataFrame:
    """The same centroids from per-(npi, code) sums of matched lines.

    All three are linear in the code weights, so members are summed up per code
    before codes fan out to terms.
    """
    per_code = matched_pairs.join(cohort.select("npi"), "npi", "left_semi")
    per_member = per_code.groupBy("npi").agg(F.sum("services").alias("S"), F.sum("patients").alias("P"))
    n = per_member.select(F.count(F.lit(1))).scalar()
    by_code = per_code.join(per_member, "npi").groupBy("hcpcs_code").agg(
        F.sum(F.col("lines") * F.col("S")).alias("tot"),
        F.sum(F.col("lines") * safe_ratio("S", "P")).alias("avg"),
        F.sum(F.col("lines") * F.col("P")).alias("pat"),
    )
    contrib = by_code.join(weights, "hcpcs_code").groupBy("term").agg(
        *[F.sum(F.col("weight") * F.col(c)).alias(c) for c in ("tot", "avg", "pat")])

    def mean(c: str):
        return F.when(n > 0, F.coalesce(F.col(c), F.lit(0.0)) / n).otherwise(F.lit(0.0))

    return (vocabulary.select("term").join(contrib, "term", "left")
            .select("term", mean("tot").alias("tot"), mean("avg").alias("avg"), mean("pat").alias("pat")))


_COHORT_TERMS_CTE = _TERMS_CTE + """,
cohort_lines AS (
  SELECT p.* FROM provider_procedures p
  WHERE p.hcpcs_code IN (SELECT hcpcs_code FROM procedure_codes)
    AND p.npi IN (SELECT npi FROM physicians WHERE specialty = 'Cardiology')
),
member AS (
  SELECT npi, sum(line_srvc_cnt) AS S, coalesce(sum(bene_unique_cnt), 0) AS P
  FROM cohort_lines GROUP BY npi
),
b AS (
  SELECT l.npi, w.term, sum(w.weight) AS B
  FROM cohort_lines l JOIN weights w USING (hcpcs_code) GROUP BY l.npi, w.term
),
centroid AS (
  SELECT v.term,
         coalesce(sum(b.B * m.S), 0) / greatest((SELECT count(*) FROM member), 1) AS tot,
         coalesce(sum(b.B * CASE WHEN m.P <> 0 THEN m.S / m.P ELSE 0 END), 0)
           / greatest((SELECT count(*) FROM member), 1) AS avg,
         coalesce(sum(b.B * m.P), 0) / greatest((SELECT count(*) FROM member), 1) AS pat
  FROM vocabulary v LEFT JOIN b ON b.term = v.term LEFT JOIN member m ON m.npi = b.npi
  GROUP BY v.term
)
"""

COHORT_TERM_CENTROIDS_SQL = "WITH " + _COHORT_TERMS_CTE + "SELECT term, tot, avg, pat FROM centroid"
