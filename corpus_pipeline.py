"""From raw documents to token counts: the stages of a training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.bpe import default_tokenizer, token_digests
from cohortlens.llm.decontamination import find_passages
from cohortlens.llm.line_dedup import drop_common_lines
from cohortlens.llm.near_dedup import near_duplicate_groups
from cohortlens.llm.quality_rules import apply_quality_rules
from cohortlens.session import scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return apply_quality_rules(docs, labels).where("kept").select(*COLUMNS)


def _row_key() -> Column:
    """Tells documents apart that have no id or share one."""
    return F.xxhash64("doc_id", "text")


def _second_key() -> Column:
    """Tells apart the few documents among billions whose first keys agree by chance."""
    return F.xxhash64("text", "doc_id", F.lit(1))


def _near_copies(docs: DataFrame) -> DataFrame:
    """The group of near copies that each document belongs to, by ``key``.

    Copies agree in 80 percent of their shingles.  At that similarity 20 bands
    would miss one pair in 2,800, and 25 miss one in 20,000.
    """
    return near_duplicate_groups(docs.select(_row_key().alias("key"), "text"), "key", threshold_percent=80, bands=25)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share, and documents left without any word.

    Near copies count as one document here, or an article with ten copies would
    lose all its lines in every copy.
    """
    shorter = drop_common_lines(docs, groups=_near_copies(docs), group_key=_row_key())
    shorter = shorter.where(r"text RLIKE '[^\\x20\\x09-\\x0D]'")
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = _near_copies(docs).where("kept").select("key").distinct()
    rows = docs.withColumns({"key": _row_key(), "second": _second_key()}).join(kept, "key", "left_semi")
    return rows.dropDuplicates(["key", "second"]).select(*COLUMNS)


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    keyed = docs.withColumn("key", F.struct(_row_key(), _second_key()))
    leaked = find_passages(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="key")
    return keyed.join(leaked.select("key").distinct(), "key", "left_anti").select(*COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of what is left."""
    return token_digests(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_documents),
    ("tokenisation", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each from the last one's written result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
