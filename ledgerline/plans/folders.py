"""Replacing single folders of a partitioned Parquet table, safely at any stop.

The new rows are first written as copies to a work folder, then listed in a plan;
only then are the table's folders overwritten from the copies. Whatever moment a run
stops at, the next one finds either no plan, and the table as it was, or a plan with
whole copies, from which it writes all those folders again. Nothing else may write to
the table between a stopped run and the next one. At the end plan and copies are
empty, so no rows stay behind in the work folder.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import settings

#: Data files hold about this many bytes or more, and less than twice as many.
FILE_BYTES = 256 << 20
#: Each task reads one whole file, so that a copy has the same files without a shuffle.
WHOLE_FILES = {f"spark.sql.files.{name}": str(2 * FILE_BYTES) for name in ("maxPartitionBytes", "openCostInBytes")}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def data_files(spark: SparkSession, table_path: str, key: str) -> DataFrame:
    """(key, path, bytes) of each data file; only folders are listed, no file is read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table_path)
    return files.select(key, "path", F.col("length").alias("bytes"))


def folder_sizes(spark: SparkSession, table_path: str, key: str) -> dict[Any, int]:
    """Bytes of data in each folder; a table has a bounded number of those."""
    sizes = data_files(spark, table_path, key).groupBy(key).agg(F.sum("bytes"))
    return dict(map(tuple, sizes.collect()))


def replace_folders(table_path: str, work_path: str, rows: DataFrame, key: str, sizes: dict[Any, int]) -> int:
    """Replaces the folders that ``sizes`` names (a value of ``key``: about how
    many bytes it will hold) by those of ``rows`` that have the value; returns
    their number. ``rows`` may be read from the table itself."""
    if not sizes:
        return 0
    return replace_placed_folders(table_path, work_path, placed(rows, key, sizes).drop(PLACE), key, sizes)


def write_folders(table_path: str, rows: DataFrame, key: str, sizes: dict[Any, int]) -> int:
    """Writes folders that the table doesn't have yet, without copies; returns their number."""
    if sizes:
        _overwrite_folders(placed(rows, key, sizes).drop(PLACE), table_path, key)
    return len(sizes)


def replace_placed_folders(table_path: str, work_path: str, rows: DataFrame, key: str, sizes: dict[Any, int]) -> int:
    """``replace_folders`` for rows that are already ``placed`` in the tasks that write them."""
    spark = rows.sparkSession
    rows.write.mode("overwrite").partitionBy(key).parquet(f"{work_path}/copies")
    plan = spark.createDataFrame(list(sizes.items()), f"{key} {rows.schema[key].dataType.simpleString()}, bytes long")
    plan.coalesce(1).write.mode("overwrite").parquet(f"{work_path}/plan")
    return finish_replacement(spark, table_path, work_path, rows.schema, key)


#: The column that tells which task writes a row.
PLACE = "_place"


def placed(rows: DataFrame, key: str, sizes: dict[Any, int], together: list[str] | None = None) -> DataFrame:
    """One task for each file of a large folder, its rows spread evenly over
    them, and one for several small folders, which get a file each. Rows of a
    folder that are equal in the columns ``together`` share a task."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    room = min(FILE_BYTES, sum(size + 1 for size in sizes.values()) // cores + 1)
    firsts, total, held = [], 0, room
    for value, size in sizes.items():
        count = max(1, size // FILE_BYTES)
        if count == 1 and held + size < room:
            held += size + 1
        else:
            total += count
            held = size + 1 if count == 1 else room
        firsts.append((value, total - count, count))
    kind = rows.schema[key].dataType.simpleString()
    places = rows.sparkSession.createDataFrame(firsts, f"{key} {kind}, first_file int, own_files int")
    # the constant makes this hash differ from one that the key may come from
    spread = F.pmod(F.xxhash64(F.lit(PLACE), *(together or (c for c in rows.columns if c != key))), F.col("own_files"))
    place = (F.col("first_file") + spread).cast("int").alias(PLACE)
    return rows.join(F.broadcast(places), key).select(*rows.columns, place).repartitionById(total, F.col(PLACE))


def finish_replacement(spark: SparkSession, table_path: str, work_path: str, schema, key: str) -> int:
    """Carries out what an earlier call has planned, if anything is left of it."""
    plan_path, copies_path = f"{work_path}/plan", f"{work_path}/copies"
    if not path_exists(spark, plan_path):
        return 0
    plan_schema = f"{key} {schema[key].dataType.simpleString()}, bytes long"
    sizes = dict(map(tuple, spark.read.schema(plan_schema).parquet(plan_path).collect()))
    if sizes:
        copies = spark.read.schema(schema).parquet(copies_path).select(schema.fieldNames())
        kept = {row[0] for row in copies.select(key).distinct().collect()}
        with settings(spark, WHOLE_FILES):
            _overwrite_folders(copies, table_path, key)
        nothing = spark.createDataFrame([], schema).drop(key)
        for value in sizes.keys() - kept:  # a folder without rows isn't part of the write above
            nothing.write.mode("overwrite").parquet(f"{table_path}/{key}={value}")
        spark.createDataFrame([], plan_schema).write.mode("overwrite").parquet(plan_path)
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(copies_path)
    return len(sizes)


def _overwrite_folders(rows: DataFrame, table_path: str, key: str) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(key).parquet(table_path)
