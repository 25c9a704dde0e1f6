"""Erasure, compaction and merging replace only the folders they must, and a stop
at any step loses nothing."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from ledgerline.operators.validate import valid_transactions
from ledgerline.plans import folders
from ledgerline.schema import CSV_HEADER
from ledgerline.sources.landing import landing_records

# Made-up records: c1 and c2 left early, c3 bought on both sides of the year.
SALES = [("t1", "c1", "2025-01-01"), ("t2", "c2", "2025-01-02"), ("t3", "c3", "2025-01-02"), ("t4", "c3", "2026-05-01"),
         ("t4", "c3", "2026-05-01"), ("t5", "c4", "2025-06-01"), ("t6", "c3", "2025-02-01")]


def _records(spark, sales, file_name="f1", landed="2026-06-01 00:00:00"):
    lines = [CSV_HEADER] + [f"{i},{customer},{date}T10:00:00,NA,US,p,x,1,2.50,0.10,card,completed" for i, customer, date in sales]
    rows = [(file_name, n + 1, line, landed) for n, line in enumerate(lines)]
    frame = spark.createDataFrame(rows, "file_name string, line_no long, line string, landed_at string")
    return valid_transactions(landing_records(frame.withColumn("landed_at", F.col("landed_at").cast("timestamp"))))


def _ids(frame):
    return sorted(row[0] for row in frame.select("transaction_id").collect())


def _files(path, folder=""):
    return {f"{top}/{f}" for top, _, names in os.walk(f"{path}/{folder}") for f in names if f.endswith(".parquet")}


class Stop(Exception):
    """Stands for a lost driver."""


def _before_plan(monkeypatch, path):
    from pyspark.sql.classic.dataframe import DataFrame

    monkeypatch.setattr(DataFrame, "coalesce", _stop)


def _before_overwrite(monkeypatch, path):
    monkeypatch.setattr(folders, "finish_replacement", _stop)


def _amid_overwrite(monkeypatch, path):
    def overwrite(rows, table_path, key):
        shutil.rmtree(f"{table_path}/{key}=2025-01-02")  # Spark deletes a folder before it moves the new one there
        raise Stop

    monkeypatch.setattr(folders, "_overwrite_folders", overwrite)


def _stop(*_, **__):
    raise Stop


def test_folders_of_several_files(spark, tmp_path):
    rows = spark.range(3000).select(F.col("id"), (F.col("id") % 3).cast("int").alias("part"))
    table, work = str(tmp_path / "table"), str(tmp_path / "work")
    rows.write.partitionBy("part").parquet(table)
    assert folders.replace_folders(table, work, rows.where("part < 2"), "part", {0: 3 * folders.FILE_BYTES, 1: 9}) == 2
    assert len(_files(table, "part=0")) == 3 and len(_files(table, "part=1")) == 1
    back = spark.read.parquet(table)
    assert back.count() == 3000 and back.select("id").distinct().count() == 3000
