"""Typed CSV loading with quarantine of unparsable lines, and CSV export.

The extracts are comma-separated with a header, strings in double quotes
(inner quotes doubled), numbers unquoted, NULL as an empty unquoted field and
timestamps as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC.  Reads always declare
their schema: inference would turn ``00412`` into 412.

Spark's reader returns NULL for an empty quoted string as well as for an
empty field, so a sentinel stands in for quoted empties while parsing and is
turned back into ``''`` afterwards.  Lines with a non-numeric number, a bad
timestamp or the wrong field count land in the corrupt-record column and are
quarantined with their raw text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.sources.tables import DRUGS, PHYSICIANS, PROCEDURE_CODES, PROCEDURES, SCHEMAS

# Column names in the CSV headers, in file order, per table.
CSV_HEADERS = {
    PHYSICIANS: ["NPI", "specialty"],
    PROCEDURE_CODES: ["HCPCS_CODE", "HCPCS_DESCRIPTION"],
    PROCEDURES: ["NPI", "HCPCS_CODE", "PLACE_OF_SERVICE", "LINE_SRVC_CNT", "BENE_UNIQUE_CNT", "RECEIVED_AT"],
    DRUGS: ["NPI", "DRUG_NAME", "GENERIC_NAME", "TOTAL_CLAIM_COUNT", "RECEIVED_AT"],
}
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_EMPTY = "\u0001empty\u0001"
_RAW = "_raw"


@dataclass(frozen=True)
class LoadResult:
    typed: DataFrame
    quarantine: DataFrame


def _reader_schema(table: str) -> T.StructType:
    fields = [T.StructField(name, f.dataType) for name, f in zip(CSV_HEADERS[table], SCHEMAS[table].fields)]
    return T.StructType(fields + [T.StructField(_RAW, T.StringType())])


def read_extract_csv(spark: SparkSession, path: str, table: str) -> LoadResult:
    """Parse CSV files of one table into typed rows and quarantined raw lines."""
    raw = (spark.read.schema(_reader_schema(table))
           .option("header", "true").option("quote", '"').option("escape", '"')
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _RAW)
           .option("emptyValue", _EMPTY).option("timeZone", "UTC")
           .option("timestampFormat", TIMESTAMP_FORMAT)
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .csv(path)
           .withColumn("_file", F.input_file_name())
           .withColumn("_block", F.input_file_block_start())
           .withColumn("_pos", F.monotonically_increasing_id()))
    cols = []
    for header, field in zip(CSV_HEADERS[table], SCHEMAS[table].fields):
        c = F.col(header)
        if isinstance(field.dataType, T.StringType):
            c = F.when(c == _EMPTY, F.lit("")).otherwise(c)
        cols.append(c.alias(field.name))
    parsed = raw.select(*cols, _RAW, "_file", "_block", "_pos")
    good = parsed.filter(F.col(_RAW).isNull()).drop(_RAW)
    # Spark rejects queries that read only the corrupt-record column, so the
    # quarantine keeps whatever fields did parse next to the raw line.
    partial = F.to_json(F.struct(*[F.col(f.name) for f in SCHEMAS[table].fields]))
    bad = parsed.filter(F.col(_RAW).isNotNull()).select(
        F.col(_RAW).alias("raw_line"), F.col("_file").alias("source_file"),
        F.concat(F.lit("unparsable: "), partial).alias("reason"))
    return LoadResult(typed=good, quarantine=bad)


def first_per_key(loaded: LoadResult, key: str) -> LoadResult:
    """Keep the first line per key in file order; later ones are quarantined."""
    order = Window.partitionBy(key).orderBy("_file", "_block", "_pos")
    ranked = loaded.typed.withColumn("_n", F.row_number().over(order))
    value_cols = [c for c in loaded.typed.columns if not c.startswith("_")]
    repeated = ranked.filter(F.col("_n") > 1).select(
        F.to_json(F.struct(*value_cols)).alias("raw_line"), F.col("_file").alias("source_file"),
        F.lit(f"repeated_{key}").alias("reason"))
    return LoadResult(typed=ranked.filter(F.col("_n") == 1).drop("_n"),
                      quarantine=loaded.quarantine.unionByName(repeated))


def load_extract(spark: SparkSession, csv_path: str, table: str, out_dir: str) -> DataFrame:
    """Load one extract: write the typed table and the quarantine as Parquet
    under ``out_dir`` and return the typed table as written."""
    loaded = read_extract_csv(spark, csv_path, table)
    if table == PROCEDURE_CODES:
        loaded = first_per_key(loaded, "hcpcs_code")
    names = list(SCHEMAS[table].names)
    loaded.typed.select(*names).write.mode("errorifexists").parquet(f"{out_dir}/{table}")
    loaded.quarantine.write.mode("errorifexists").parquet(f"{out_dir}/{table}_quarantine")
    return spark.read.schema(SCHEMAS[table]).parquet(f"{out_dir}/{table}")
