"""Typed access to the four input tables stored as Parquet.

Every table lives at ``<data_dir>/<name>.parquet``.  Reads declare their
schema, so a missing or renamed column fails at once instead of being
inferred, and Catalyst prunes unused columns and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PHYSICIANS = "physicians"
PROCEDURE_CODES = "procedure_codes"
PROCEDURES = "provider_procedures"
DRUGS = "provider_drugs"

SCHEMAS: dict[str, T.StructType] = {
    PHYSICIANS: T.StructType([
        T.StructField("npi", T.LongType()),
        T.StructField("specialty", T.StringType()),
    ]),
    PROCEDURE_CODES: T.StructType([
        T.StructField("hcpcs_code", T.StringType()),
        T.StructField("description", T.StringType()),
    ]),
    PROCEDURES: T.StructType([
        T.StructField("npi", T.LongType()),
        T.StructField("hcpcs_code", T.StringType()),
        T.StructField("place_of_service", T.StringType()),
        T.StructField("line_srvc_cnt", T.DoubleType()),
        T.StructField("bene_unique_cnt", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    DRUGS: T.StructType([
        T.StructField("npi", T.LongType()),
        T.StructField("drug_name", T.StringType()),
        T.StructField("generic_name", T.StringType()),
        T.StructField("total_claim_count", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Tables:
    """The four inputs of the feature jobs, as lazily read DataFrames."""

    physicians: DataFrame
    procedure_codes: DataFrame
    procedures: DataFrame
    drugs: DataFrame


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(
        physicians=read_table(spark, data_dir, PHYSICIANS),
        procedure_codes=read_table(spark, data_dir, PROCEDURE_CODES),
        procedures=read_table(spark, data_dir, PROCEDURES),
        drugs=read_table(spark, data_dir, DRUGS),
    )
