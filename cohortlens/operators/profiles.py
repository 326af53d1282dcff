"""Descriptive profiles: per physician, per specialty and per code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.aggregates import by_physician
from cohortlens.operators.labels import binary_label


def _specialty_of(physicians: DataFrame) -> DataFrame:
    """Distinct (npi, specialty) with a specialty; an npi has one specialty."""
    return physicians.filter(F.col("specialty").isNotNull()).select("npi", "specialty").distinct()


def physician_activity_summary(physicians: DataFrame, procedures: DataFrame, drugs: DataFrame,
                               codes: DataFrame) -> DataFrame:
    """One row per physician: specialty, billing breadth and volume,
    unknown-code lines and prescribing volume (0 when absent)."""
    known = codes.select("hcpcs_code", F.lit(True).alias("_known"))
    billed = (procedures.join(known, "hcpcs_code", "left").groupBy("npi").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("hcpcs_code").alias("codes"),
        F.count_if(F.col("_known").isNull()).alias("unknown_code_lines"),
        F.sum("line_srvc_cnt").alias("services")))
    prescribed = drugs.groupBy("npi").agg(
        F.count_distinct("generic_name").alias("generics"),
        F.sum("total_claim_count").alias("claims"))
    people = physicians.groupBy("npi").agg(F.max("specialty").alias("specialty"))
    return (people.join(billed, "npi", "left").join(prescribed, "npi", "left")
            .select("npi", "specialty",
                    F.coalesce("lines", F.lit(0)).alias("lines"),
                    F.coalesce("codes", F.lit(0)).alias("codes"),
                    F.coalesce("unknown_code_lines", F.lit(0)).alias("unknown_code_lines"),
                    F.coalesce("services", F.lit(0.0)).alias("services"),
                    F.coalesce("generics", F.lit(0)).alias("generics"),
                    F.coalesce("claims", F.lit(0.0)).alias("claims")))


PHYSICIAN_ACTIVITY_SUMMARY_SQL = """
WITH people AS (SELECT npi, max(specialty) AS specialty FROM physicians GROUP BY npi),
b AS (
  SELECT npi, count(*) AS lines, count(DISTINCT hcpcs_code) AS codes,
         count_if(hcpcs_code NOT IN (SELECT hcpcs_code FROM procedure_codes)) AS unknown_code_lines,
         sum(line_srvc_cnt) AS services
  FROM provider_procedures GROUP BY npi
),
d AS (SELECT npi, count(DISTINCT generic_name) AS generics, sum(total_claim_count) AS claims
      FROM provider_drugs GROUP BY npi)
SELECT npi, specialty, coalesce(lines, 0) AS lines, coalesce(codes, 0) AS codes,
       coalesce(unknown_code_lines, 0) AS unknown_code_lines, coalesce(services, 0) AS services,
       coalesce(generics, 0) AS generics, coalesce(claims, 0) AS claims
FROM people LEFT JOIN b USING (npi) LEFT JOIN d USING (npi)
"""


def top_codes_per_specialty(physicians: DataFrame, procedures: DataFrame, codes: DataFrame,
                            k: int = 10) -> DataFrame:
    """For each specialty, the ``k`` codes with most services (ties by code).

    The ranking window is partitioned by specialty over per-code sums, so each
    window holds at most one row per code, however many lines there are.
    """
    per_code = (by_physician(procedures).join(_specialty_of(physicians), "npi")
                .groupBy("specialty", "hcpcs_code")
                .agg(F.sum("line_srvc_cnt").alias("services"),
                     F.count_distinct("npi").alias("physicians")))
    order = Window.partitionBy("specialty").orderBy(F.desc("services"), F.asc("hcpcs_code"))
    top = per_code.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
    return (top.join(codes.select("hcpcs_code", "description"), "hcpcs_code", "left")
            .select("specialty", "rank", "hcpcs_code", "description", "services", "physicians"))


TOP_CODES_PER_SPECIALTY_SQL = """
WITH s AS (SELECT DISTINCT npi, specialty FROM physicians WHERE specialty IS NOT NULL),
pc AS (
  SELECT s.specialty, p.hcpcs_code, sum(p.line_srvc_cnt) AS services, count(DISTINCT p.npi) AS physicians
  FROM provider_procedures p JOIN s USING (npi) GROUP BY 1, 2
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY specialty ORDER BY services DESC, hcpcs_code) AS INTEGER) AS rank FROM pc)
SELECT r.specialty, r.rank, r.hcpcs_code, c.description, r.services, r.physicians
FROM r LEFT JOIN procedure_codes c USING (hcpcs_code) WHERE r.rank <= 10
"""


def code_usage_profile(physicians: DataFrame, procedures: DataFrame, codes: DataFrame) -> DataFrame:
    """Per code (billed or in the lookup): usage and the cohort's share of services."""
    labels = binary_label(physicians).filter(F.col("target")).select("npi", F.lit(True).alias("_pos"))
    billed = by_physician(procedures).groupBy("npi", "hcpcs_code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_srvc_cnt").alias("services"))
    usage = (billed.join(labels, "npi", "left").groupBy("hcpcs_code").agg(
        F.sum("lines").alias("lines"), F.count("npi").alias("physicians"), F.sum("services").alias("services"),
        F.sum(F.when(F.col("_pos"), F.col("services")).otherwise(0.0)).alias("_pos_services")))
    lookup = codes.select("hcpcs_code", F.lit(True).alias("in_lookup"))
    services = F.coalesce(F.col("services"), F.lit(0.0))
    return (usage.join(lookup, "hcpcs_code", "full")
            .select("hcpcs_code", F.coalesce("in_lookup", F.lit(False)).alias("in_lookup"),
                    F.coalesce("lines", F.lit(0)).alias("lines"),
                    F.coalesce("physicians", F.lit(0)).alias("physicians"),
                    services.alias("services"),
                    F.when(services != 0, F.col("_pos_services") / services).alias("positive_share")))


CODE_USAGE_PROFILE_SQL = """
WITH pos AS (SELECT DISTINCT npi FROM physicians WHERE specialty = 'Cardiology'),
u AS (
  SELECT hcpcs_code, count(*) AS lines, count(DISTINCT npi) AS physicians, sum(line_srvc_cnt) AS services,
         sum(CASE WHEN npi IN (SELECT npi FROM pos) THEN line_srvc_cnt ELSE 0 END) AS ps
  FROM provider_procedures GROUP BY hcpcs_code
)
SELECT coalesce(u.hcpcs_code, c.hcpcs_code) AS hcpcs_code, c.hcpcs_code IS NOT NULL AS in_lookup,
       coalesce(u.lines, 0) AS lines, coalesce(u.physicians, 0) AS physicians,
       coalesce(u.services, 0) AS services,
       CASE WHEN coalesce(u.services, 0) <> 0 THEN u.ps / u.services END AS positive_share
FROM u FULL JOIN procedure_codes c ON u.hcpcs_code = c.hcpcs_code
"""


def drug_usage_by_specialty(physicians: DataFrame, drugs: DataFrame) -> DataFrame:
    """Per (specialty, generic name): distinct prescribers and total claims."""
    return (drugs.filter(F.col("generic_name").isNotNull())
            .join(_specialty_of(physicians), "npi")
            .groupBy("specialty", "generic_name")
            .agg(F.count_distinct("npi").alias("prescribers"),
                 F.coalesce(F.sum("total_claim_count"), F.lit(0.0)).alias("claims")))


DRUG_USAGE_BY_SPECIALTY_SQL = """
WITH s AS (SELECT DISTINCT npi, specialty FROM physicians WHERE specialty IS NOT NULL)
SELECT s.specialty, d.generic_name, count(DISTINCT d.npi) AS prescribers,
       coalesce(sum(d.total_claim_count), 0) AS claims
FROM provider_drugs d JOIN s USING (npi) WHERE d.generic_name IS NOT NULL GROUP BY 1, 2
"""


# Place-of-service codes on billed lines: facility (hospital and other
# institutional settings) and office.
FACILITY, OFFICE = "F", "O"


PLACE_COUNTS = ["facility_lines", "office_lines", "unplaced_lines"]
PLACE_SUMS = ["facility_services", "office_services", "unplaced_services"]


def _place_sums(lines: DataFrame, by: str) -> DataFrame:
    """Lines and services per ``by`` value split by facility, office and no place.

    The sums are algebraic, so a key holding a large share of all lines is
    combined map-side before the shuffle.
    """
    place, services = F.col("place_of_service"), F.coalesce(F.col("line_srvc_cnt"), F.lit(0.0))
    facility, office = place == FACILITY, place == OFFICE
    unplaced = ~F.coalesce(facility | office, F.lit(False))
    return lines.groupBy(by).agg(
        F.count_if(facility).alias("facility_lines"),
        F.count_if(office).alias("office_lines"),
        F.count_if(unplaced).alias("unplaced_lines"),
        F.sum(F.when(facility, services).otherwise(0.0)).alias("facility_services"),
        F.sum(F.when(office, services).otherwise(0.0)).alias("office_services"),
        F.sum(F.when(unplaced, services).otherwise(0.0)).alias("unplaced_services"))


def _facility_share() -> Column:
    """facility / (facility + office) services, NULL when that sum is 0."""
    placed = F.col("facility_services") + F.col("office_services")
    return F.when(placed != 0, F.col("facility_services") / placed)


def place_of_service_mix(physicians: DataFrame, procedures: DataFrame) -> DataFrame:
    """One row per physician: lines and services billed in a facility, in an
    office and without a recorded place, and the facility share of placed
    services.

    ``facility_share = facility_services / (facility_services + office_services)``,
    NULL when that sum is 0 (no placed services).  Counts and sums are 0, never
    NULL, for physicians without lines.
    """
    people = physicians.groupBy("npi").agg(F.max("specialty").alias("specialty"))
    return (people.join(_place_sums(procedures, "npi"), "npi", "left")
            .select("npi", "specialty",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in PLACE_COUNTS],
                    *[F.coalesce(c, F.lit(0.0)).alias(c) for c in PLACE_SUMS])
            .withColumn("facility_share", _facility_share()))


PLACE_OF_SERVICE_MIX_SQL = """
WITH people AS (SELECT npi, max(specialty) AS specialty FROM physicians GROUP BY npi),
b AS (
  SELECT npi,
         count_if(place_of_service = 'F') AS facility_lines,
         count_if(place_of_service = 'O') AS office_lines,
         count_if(place_of_service IS NULL OR place_of_service NOT IN ('F', 'O')) AS unplaced_lines,
         sum(CASE WHEN place_of_service = 'F' THEN coalesce(line_srvc_cnt, 0) ELSE 0 END) AS facility_services,
         sum(CASE WHEN place_of_service = 'O' THEN coalesce(line_srvc_cnt, 0) ELSE 0 END) AS office_services,
         sum(CASE WHEN place_of_service IS NULL OR place_of_service NOT IN ('F', 'O')
                  THEN coalesce(line_srvc_cnt, 0) ELSE 0 END) AS unplaced_services
  FROM provider_procedures GROUP BY npi
)
SELECT npi, specialty,
       coalesce(facility_lines, 0) AS facility_lines, coalesce(office_lines, 0) AS office_lines,
       coalesce(unplaced_lines, 0) AS unplaced_lines,
       CAST(coalesce(facility_services, 0) AS DOUBLE) AS facility_services,
       CAST(coalesce(office_services, 0) AS DOUBLE) AS office_services,
       CAST(coalesce(unplaced_services, 0) AS DOUBLE) AS unplaced_services,
       CASE WHEN coalesce(facility_services, 0) + coalesce(office_services, 0) <> 0
            THEN facility_services / (facility_services + office_services) END AS facility_share
FROM people LEFT JOIN b USING (npi)
"""


def place_of_service_by_specialty(physicians: DataFrame, procedures: DataFrame) -> DataFrame:
    """One row per specialty: how many of its physicians bill, and the lines,
    services and facility share of their billing by place of service.

    Lines are first summed per physician (one shuffle on npi, combined
    map-side), so the join with specialties and the final grouping see one
    row per physician, not one per line.  A physician listed under two
    specialties counts in both.
    """
    per_npi = _place_sums(procedures, "npi")
    summed = (per_npi.join(_specialty_of(physicians), "npi")
              .groupBy("specialty")
              .agg(F.count(F.lit(1)).alias("physicians"),
                   *[F.sum(c).cast("long").alias(c) for c in PLACE_COUNTS],
                   *[F.sum(c).alias(c) for c in PLACE_SUMS]))
    return summed.withColumn("facility_share", _facility_share())


PLACE_OF_SERVICE_BY_SPECIALTY_SQL = """
WITH s AS (SELECT DISTINCT npi, specialty FROM physicians WHERE specialty IS NOT NULL)
SELECT s.specialty, count(DISTINCT p.npi) AS physicians,
       count_if(place_of_service = 'F') AS facility_lines,
       count_if(place_of_service = 'O') AS office_lines,
       count_if(place_of_service IS NULL OR place_of_service NOT IN ('F', 'O')) AS unplaced_lines,
       CAST(sum(CASE WHEN place_of_service = 'F' THEN coalesce(line_srvc_cnt, 0) ELSE 0 END) AS DOUBLE)
         AS facility_services,
       CAST(sum(CASE WHEN place_of_service = 'O' THEN coalesce(line_srvc_cnt, 0) ELSE 0 END) AS DOUBLE)
         AS office_services,
       CAST(sum(CASE WHEN place_of_service IS NULL OR place_of_service NOT IN ('F', 'O')
                     THEN coalesce(line_srvc_cnt, 0) ELSE 0 END) AS DOUBLE) AS unplaced_services,
       CASE WHEN sum(CASE WHEN place_of_service IN ('F', 'O') THEN coalesce(line_srvc_cnt, 0) ELSE 0 END) <> 0
            THEN sum(CASE WHEN place_of_service = 'F' THEN coalesce(line_srvc_cnt, 0) ELSE 0 END)
                 / sum(CASE WHEN place_of_service IN ('F', 'O') THEN coalesce(line_srvc_cnt, 0) ELSE 0 END)
       END AS facility_share
FROM provider_procedures p JOIN s USING (npi)
GROUP BY s.specialty
"""
