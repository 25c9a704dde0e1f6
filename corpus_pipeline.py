"""From raw documents to packed training sequences.

``STAGES`` names the steps in order: drop documents of poor lines, keep one of
each group of near-duplicates, take out benchmark passages, mask credentials,
pack what is left. Every step reads what the one before it wrote, so a lost
executor costs one step at most. All steps but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontaminate, line_quality, queries, secret_scan, simhash
from ledgerline.session import work_dir
from ledgerline.sources.tables import read_table


#: Most documents that a task hands to Python at once.
BATCH_DOCUMENTS = 1024


def _limit_batches(spark: SparkSession) -> None:
    """Keeps batches of whole documents small in memory; a lower setting of the
    session stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_DOCUMENTS:
        spark.conf.set(setting, BATCH_DOCUMENTS)


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with another text, and its length where that has changed."""
    new = "new_text"
    while new in docs.columns:
        new += "_"
    changed = {"text": F.col(new)}
    if "n_chars" in docs.columns:
        same = F.col(new).eqNullSafe(F.col("text"))
        changed["n_chars"] = F.when(same, F.col("n_chars")).otherwise(F.length(new).cast(docs.schema["n_chars"].dataType))
    return docs.withColumn(new, text).select(*(changed.get(name, F.col(name)).alias(name) for name in docs.columns))


def keep_good_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose lines are mostly content."""
    _limit_batches(spark)
    model = line_quality.train_line_model(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(line_quality.line_quality(F.col("text"), model)["kept"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    _limit_batches(spark)
    return simhash.drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """No contaminated documents, and no benchmark passages in the others."""
    _limit_batches(spark)
    clean = decontaminate.remove_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return _with_text(clean, F.col("clean_text")).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials masked."""
    log_odds = secret_scan.transition_log_odds(queries.secret_samples(docs))
    return _with_text(docs, secret_scan.mask_secrets(F.col("text"), log_odds))


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    _limit_batches(spark)
    return queries.pack(docs)


STAGES = [
    ("line quality", keep_good_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", remove_benchmarks),
    ("secrets", mask_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
