"""Data-quality checks on the raw extracts: rule counts, clean and quarantine
splits, unknown codes, orphan provider numbers, label variants, late lines.

Repeats are found by grouping on every column (NULLs group together), so the
work is one shuffle of the lines; no line is compared with another pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import month_start_utc, npi_check_digit_ok
from cohortlens.operators.aggregates import by_physician

PROCEDURE_COLUMNS = ["npi", "hcpcs_code", "place_of_service", "line_srvc_cnt",
                     "bene_unique_cnt", "received_at"]
DRUG_COLUMNS = ["npi", "drug_name", "generic_name", "total_claim_count", "received_at"]

PROCEDURE_RULES = ["npi_check_digit", "unknown_npi", "unknown_code", "negative_services",
                   "missing_patients", "zero_patients", "patients_exceed_services",
                   "repeated_line", "resent_line"]
DRUG_RULES = ["npi_check_digit", "unknown_npi", "missing_drug_name", "missing_generic_name",
              "missing_claims", "repeated_line"]

# White space for "blank" checks: ASCII controls used as spacing plus every
# Unicode space separator (which includes the no-break space U+00A0).
BLANK_PATTERN = r"^[\t\n\x0B\f\r\p{Z}]*$"
EDGE_SPACE_PATTERN = r"^[\t\n\x0B\f\r\p{Z}]+|[\t\n\x0B\f\r\p{Z}]+$"


def _blank(c: Column) -> Column:
    return c.isNull() | c.rlike(BLANK_PATTERN)


def _known(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: the key occurs in ``keys`` (a distinct-key join)."""
    return df.join(keys.select(key).distinct().withColumn(flag, F.lit(True)), key, "left") \
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _rule_report(lines: DataFrame, rules: list[str]) -> DataFrame:
    """``(rule, bad_lines)`` for every rule, from distinct lines with counts.

    ``lines`` holds one row per distinct line with ``copies`` and one
    boolean column per line-level rule plus ``resent``.
    """
    aggs = []
    for r in rules:
        if r == "repeated_line":
            aggs.append(F.sum(F.col("copies") - 1).alias(r))
        elif r == "resent_line":
            aggs.append(F.count_if(F.col("resent")).alias(r))
        else:
            aggs.append(F.sum(F.when(F.col(r), F.col("copies")).otherwise(0)).alias(r))
    wide = lines.agg(*aggs)
    cells = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("long").alias("bad_lines"))
        for r in rules]))
    return wide.select(cells.alias("c")).select("c.rule", "c.bad_lines")


def _split(lines: DataFrame, columns: list[str], blocking: list[str],
           noted: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Clean lines (one copy each) and quarantined copies with rule names.

    Only ``blocking`` rules send a line to quarantine; there it also names the
    ``noted`` rules that it breaks.
    """
    def broken(rules: list[str]) -> Column:
        return F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in rules]), lambda x: x.isNotNull())
    tagged = lines.withColumns({"_rules": broken(blocking + (noted or [])), "_blocked": F.size(broken(blocking)) > 0})
    clean = tagged.filter(~F.col("_blocked")).select(*columns)
    bad = (tagged.filter("_blocked")
           .select(*columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"), "_rules")
           .select(*columns, F.when(F.col("_copy") > 1,
                                    F.array_union("_rules", F.array(F.lit("repeated_line"))))
                   .otherwise(F.col("_rules")).alias("rules")))
    extra = (tagged.filter(~F.col("_blocked") & (F.col("copies") > 1))
             .select(*columns, "_rules", F.explode(F.sequence(F.lit(2), F.col("copies"))).alias("_copy"))
             .select(*columns, F.array_union("_rules", F.array(F.lit("repeated_line"))).alias("rules")))
    return clean, bad.unionByName(extra)


def procedure_line_checks(procedures: DataFrame, physicians: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per distinct billed line with its copy count and rule flags."""
    distinct = procedures.groupBy(*PROCEDURE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    first_arrival = Window.partitionBy(*PROCEDURE_COLUMNS[:5])
    flagged = _known(_known(distinct, physicians, "npi", "_npi_known"), codes, "hcpcs_code", "_code_known")
    s, p = F.col("line_srvc_cnt"), F.col("bene_unique_cnt")
    return flagged.select(
        *PROCEDURE_COLUMNS, "copies",
        (~npi_check_digit_ok("npi")).alias("npi_check_digit"),
        (~F.col("_npi_known")).alias("unknown_npi"),
        (~F.col("_code_known")).alias("unknown_code"),
        F.coalesce(s < 0, F.lit(False)).alias("negative_services"),
        p.isNull().alias("missing_patients"),
        F.coalesce(p == 0, F.lit(False)).alias("zero_patients"),
        F.coalesce(p > F.ceil(s), F.lit(False)).alias("patients_exceed_services"),
        (F.col("received_at") > F.min("received_at").over(first_arrival)).alias("resent"),
    )


def validate_procedures(checks: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(report, clean, quarantine) for billed lines.

    Clean lines break no rule other than a missing patient count and are not
    re-sent copies; each repeated group contributes one clean copy.
    """
    report = _rule_report(checks, PROCEDURE_RULES)
    blocking = [r for r in PROCEDURE_RULES if r not in ("missing_patients", "repeated_line", "resent_line")]
    checks = checks.withColumn("resent_line", F.col("resent"))
    clean, quarantine = _split(checks, PROCEDURE_COLUMNS, blocking + ["resent_line"], ["missing_patients"])
    return report, clean, quarantine


def drug_line_checks(drugs: DataFrame, physicians: DataFrame) -> DataFrame:
    distinct = drugs.groupBy(*DRUG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    flagged = _known(distinct, physicians, "npi", "_npi_known")
    c = F.col("total_claim_count")
    return flagged.select(
        *DRUG_COLUMNS, "copies",
        (~npi_check_digit_ok("npi")).alias("npi_check_digit"),
        (~F.col("_npi_known")).alias("unknown_npi"),
        _blank(F.col("drug_name")).alias("missing_drug_name"),
        _blank(F.col("generic_name")).alias("missing_generic_name"),
        (c.isNull() | (c < 0)).alias("missing_claims"),
    )


def validate_drugs(checks: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    report = _rule_report(checks, DRUG_RULES)
    blocking = [r for r in DRUG_RULES if r != "repeated_line"]
    clean, quarantine = _split(checks, DRUG_COLUMNS, blocking)
    return report, clean, quarantine


_LUHN_SQL = " + ".join(
    (f"(CASE WHEN 2 * CAST(substr(d, {16 - k}, 1) AS INTEGER) > 9 THEN 2 * CAST(substr(d, {16 - k}, 1) AS INTEGER) - 9 "
     f"ELSE 2 * CAST(substr(d, {16 - k}, 1) AS INTEGER) END)") if k % 2 == 0
    else f"CAST(substr(d, {16 - k}, 1) AS INTEGER)"
    for k in range(1, 16))


def luhn_ok_sql(npi: str) -> str:
    """DuckDB expression: the npi is 10 digits and passes the check digit rule."""
    return (f"(({npi} BETWEEN 1000000000 AND 9999999999) AND "
            f"(SELECT ({_LUHN_SQL}) % 10 = 0 FROM (SELECT '80840' || CAST({npi} AS VARCHAR) AS d)))")


VALIDATE_PROVIDER_PROCEDURES_SQL = f"""
WITH d AS (
  SELECT npi, hcpcs_code, place_of_service, line_srvc_cnt, bene_unique_cnt, received_at, count(*) AS copies
  FROM provider_procedures GROUP BY ALL
),
f AS (
  SELECT *, NOT coalesce({luhn_ok_sql('npi')}, false) AS npi_check_digit,
         npi NOT IN (SELECT npi FROM physicians) AS unknown_npi,
         hcpcs_code NOT IN (SELECT hcpcs_code FROM procedure_codes) AS unknown_code,
         coalesce(line_srvc_cnt < 0, false) AS negative_services,
         bene_unique_cnt IS NULL AS missing_patients,
         coalesce(bene_unique_cnt = 0, false) AS zero_patients,
         coalesce(bene_unique_cnt > ceil(line_srvc_cnt), false) AS patients_exceed_services,
         received_at > min(received_at) OVER (PARTITION BY npi, hcpcs_code, place_of_service, line_srvc_cnt, bene_unique_cnt) AS resent
  FROM d
)
SELECT * FROM (
  SELECT 'npi_check_digit' AS rule, CAST(coalesce(sum(CASE WHEN npi_check_digit THEN copies END), 0) AS BIGINT) AS bad_lines FROM f
  UNION ALL SELECT 'unknown_npi', CAST(coalesce(sum(CASE WHEN unknown_npi THEN copies END), 0) AS BIGINT) FROM f
  UNION ALL SELECT 'unknown_code', CAST(coalesce(sum(CASE WHEN unknown_code THEN copies END), 0) AS BIGINT) FROM f
  UNION ALL SELECT 'negative_services', CAST(coalesce(sum(CASE WHEN negative_services THEN copies END), 0) AS BIGINT) FROM f
  UNION ALL SELECT 'missing_patients', CAST(coalesce(sum(CASE WHEN missing_patients THEN copies END), 0) AS BIGINT) FROM f
  UNION ALL SELECT 'zero_patients', CAST(coalesce(sum(CASE WHEN zero_patients THEN copies END), 0) AS BIGINT) FROM f
  UNION ALL SELECT 'patients_exceed_services', CAST(coalesce(sum(CASE WHEN patients_exceed_services THEN copies END), 0) AS BIGINT) FROM f
  UNION ALL SELECT 'repeated_line', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM f
  UNION ALL SELECT 'resent_line', CAST(count_if(resent) AS BIGINT) FROM f
)
"""

VALIDATE_PROVIDER_DRUGS_SQL = f"""
WITH d AS (
  SELECT npi, drug_name, generic_name, total_claim_count, received_at, count(*) AS copies
  FROM provider_drugs GROUP BY ALL
),
f AS (
  SELECT *, NOT coalesce({luhn_ok_sql('npi')}, false) AS npi_check_digit,
         npi NOT IN (SELECT npi FROM physicians) AS unknown_npi,
         drug_name IS NULL OR regexp_matches(drug_name, '^[\\t\\n\\x0B\\f\\r\\p{{Z}}]*$') AS missing_drug_name,
         generic_name IS NULL OR regexp_matches(generic_name, '^[\\t\\n\\x0B\\f\\r\\p{{Z}}]*$') AS missing_generic_name,
         total_claim_count IS NULL OR total_claim_count < 0 AS missing_claims
  FROM d
)
SELECT * FROM (
  SELECT 'npi_check_digit' AS rule, CAST(coalesce(sum(CASE WHEN npi_check_digit THEN copies END), 0) AS BIGINT) AS bad_lines FROM f
  UNION ALL SELECT 'unknown_npi', CAST(coalesce(sum(CASE WHEN unknown_npi THEN copies END), 0) AS BIGINT) FROM f
  UNION ALL SELECT 'missing_drug_name', CAST(coalesce(sum(CASE WHEN missing_drug_name THEN copies END), 0) AS BIGINT) FROM f
  UNION ALL SELECT 'missing_generic_name', CAST(coalesce(sum(CASE WHEN missing_generic_name THEN copies END), 0) AS BIGINT) FROM f
  UNION ALL SELECT 'missing_claims', CAST(coalesce(sum(CASE WHEN missing_claims THEN copies END), 0) AS BIGINT) FROM f
  UNION ALL SELECT 'repeated_line', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM f
)
"""


def unknown_code_report(procedures: DataFrame, codes: DataFrame) -> DataFrame:
    """Billed codes absent from the lookup, their volume, and whether left
    zero-padding to five characters would find them."""
    unknown = procedures.join(codes.select("hcpcs_code"), "hcpcs_code", "left_anti")
    per_code = unknown.groupBy("hcpcs_code").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("npi").alias("physicians"),
        F.sum("line_srvc_cnt").alias("services"))
    padded = F.when(F.col("hcpcs_code").rlike("^[0-9]{1,4}$"), F.lpad("hcpcs_code", 5, "0"))
    lookup = codes.select(F.col("hcpcs_code").alias("_padded"), F.lit(True).alias("_hit"))
    return (per_code.withColumn("_padded", padded).join(lookup, "_padded", "left")
            .select("hcpcs_code", "lines", "physicians", "services",
                    F.coalesce(F.col("_hit"), F.lit(False)).alias("padded_match")))


UNKNOWN_CODE_REPORT_SQL = """
SELECT hcpcs_code, count(*) AS lines, count(DISTINCT npi) AS physicians, sum(line_srvc_cnt) AS services,
       coalesce(regexp_full_match(hcpcs_code, '[0-9]{1,4}')
                AND lpad(hcpcs_code, 5, '0') IN (SELECT hcpcs_code FROM procedure_codes), false) AS padded_match
FROM provider_procedures WHERE hcpcs_code NOT IN (SELECT hcpcs_code FROM procedure_codes)
GROUP BY hcpcs_code
"""


def orphan_npi_report(procedures: DataFrame, drugs: DataFrame, physicians: DataFrame) -> DataFrame:
    """Provider numbers with lines but no physician row, with line counts."""
    known = physicians.select("npi")
    p = (procedures.join(known, "npi", "left_anti").groupBy("npi")
         .agg(F.count(F.lit(1)).alias("procedure_lines")))
    d = drugs.join(known, "npi", "left_anti").groupBy("npi").agg(F.count(F.lit(1)).alias("drug_lines"))
    return (p.join(d, "npi", "full")
            .select("npi", F.coalesce("procedure_lines", F.lit(0)).alias("procedure_lines"),
                    F.coalesce("drug_lines", F.lit(0)).alias("drug_lines"),
                    npi_check_digit_ok("npi").alias("valid_check_digit")))


ORPHAN_NPI_REPORT_SQL = f"""
WITH p AS (SELECT npi, count(*) AS c FROM provider_procedures WHERE npi NOT IN (SELECT npi FROM physicians) GROUP BY npi),
d AS (SELECT npi, count(*) AS c FROM provider_drugs WHERE npi NOT IN (SELECT npi FROM physicians) GROUP BY npi),
u AS (SELECT npi, coalesce(p.c, 0) AS procedure_lines, coalesce(d.c, 0) AS drug_lines FROM p FULL JOIN d USING (npi))
SELECT npi, procedure_lines, drug_lines, coalesce({luhn_ok_sql('npi')}, false) AS valid_check_digit FROM u
"""


def specialty_label_variants(physicians: DataFrame, positive: str = "Cardiology") -> DataFrame:
    """Spellings that differ from the positive category only in case or in
    leading/trailing white space (no-break spaces included)."""
    def normal(c):
        return F.lower(F.regexp_replace(c, EDGE_SPACE_PATTERN, ""))

    target = normal(F.lit(positive))
    return (physicians.filter(F.col("specialty").isNotNull() & (F.col("specialty") != positive)
                              & (normal(F.col("specialty")) == target))
            .groupBy("specialty").agg(F.count_distinct("npi").alias("physicians")))


SPECIALTY_LABEL_VARIANTS_SQL = """
SELECT specialty, count(DISTINCT npi) AS physicians FROM physicians
WHERE specialty IS NOT NULL AND specialty <> 'Cardiology'
  AND lower(regexp_replace(specialty, '^[\\t\\n\\x0B\\f\\r\\p{Z}]+|[\\t\\n\\x0B\\f\\r\\p{Z}]+$', '', 'g')) = 'cardiology'
GROUP BY specialty
"""


def late_arrival_report(procedures: DataFrame) -> DataFrame:
    """Per UTC arrival month: lines, lines arriving over 24 h after their
    physician's first line, and physicians.

    The first arrival is a per-npi aggregate joined back, not a window over
    each physician's lines, so a physician with a large share of the lines
    is handled by partial aggregation and skew-join splitting.
    """
    first = procedures.groupBy("npi").agg(F.min("received_at").alias("_first"))
    lines = procedures.select("npi", "received_at").join(first, "npi")
    late = F.col("received_at") > F.col("_first") + F.expr("INTERVAL 24 HOURS")
    return (lines.withColumn("month", month_start_utc("received_at"))
            .groupBy("month").agg(F.count(F.lit(1)).alias("lines"),
                                  F.count_if(late).alias("late_lines"),
                                  F.count_distinct("npi").alias("physicians")))


LATE_ARRIVAL_REPORT_SQL = """
WITH f AS (SELECT npi, min(received_at) AS first FROM provider_procedures GROUP BY npi)
SELECT date_trunc('month', p.received_at) AS month, count(*) AS lines,
       count_if(p.received_at > f.first + INTERVAL 24 HOURS) AS late_lines, count(DISTINCT p.npi) AS physicians
FROM provider_procedures p JOIN f USING (npi) GROUP BY 1
"""


def repair_procedures(procedures: DataFrame, codes: DataFrame) -> DataFrame:
    """Restore leading zeros lost from codes, then reduce copies of a line to one.

    A code of one to four digits that the lookup lacks gets its zeros back if
    the lookup then has it; all other codes stay.  Lines that agree in all but
    their time of arrival are copies: the earliest arrival stays, and ``copies``
    tells how many there were.  Repairing the result again changes nothing else.
    """
    known = codes.select("hcpcs_code").distinct()
    short = F.when(F.col("hcpcs_code").rlike(r"^[0-9]{1,4}\z"), F.lpad("hcpcs_code", 5, "0"))
    lost = (procedures.select("hcpcs_code", short.alias("restored")).where("restored IS NOT NULL").distinct()
            .join(known, "hcpcs_code", "left_anti")
            .join(known.withColumnRenamed("hcpcs_code", "restored"), "restored", "left_semi"))
    values = ["npi", "hcpcs_code", "place_of_service", "line_srvc_cnt", "bene_unique_cnt"]
    repaired = by_physician(procedures).join(F.broadcast(lost), "hcpcs_code", "left").withColumn("hcpcs_code", F.coalesce("restored", "hcpcs_code"))
    return repaired.groupBy(*values).agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("copies"))


REPAIR_PROVIDER_PROCEDURES_SQL = """
WITH repaired AS (
  SELECT npi, place_of_service, line_srvc_cnt, bene_unique_cnt, received_at,
         CASE WHEN regexp_full_match(hcpcs_code, '[0-9]{1,4}')
                   AND hcpcs_code NOT IN (SELECT hcpcs_code FROM procedure_codes)
                   AND lpad(hcpcs_code, 5, '0') IN (SELECT hcpcs_code FROM procedure_codes)
              THEN lpad(hcpcs_code, 5, '0') ELSE hcpcs_code END AS hcpcs_code
  FROM provider_procedures
)
SELECT npi, hcpcs_code, place_of_service, line_srvc_cnt, bene_unique_cnt,
       min(received_at) AS received_at, count(*) AS copies
FROM repaired GROUP BY npi, hcpcs_code, place_of_service, line_srvc_cnt, bene_unique_cnt
"""
