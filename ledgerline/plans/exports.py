"""Folders written for others: transactions under pseudonyms, and repaired records."""

from __future__ import annotations

import hashlib
import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerline.operators.repair import attempted_repairs, beyond_repair, repaired_records
from ledgerline.plans.sinks import ENRICHED_SCHEMA, write_quarantine
from ledgerline.schema import ENRICHED_COLUMNS, RECORD_COLUMNS
from ledgerline.session import staged
from ledgerline.sources.landing import FILE_COLUMNS

REFERENCES = {"transaction_id": "transaction_ref", "customer_id": "customer_ref"}
EXPORT_COLUMNS = [REFERENCES.get(name, name) for name in ENRICHED_COLUMNS]


def pseudonym(value: Column, kind: str, key: bytes) -> Column:
    """A keyed hash (HMAC-SHA-256) of each text. The key travels inside the
    function only, so that no plan, log or error shows it."""
    if not key:
        raise ValueError("pseudonyms need a secret key")

    @arrow_udf("string")
    def reference(values: pa.Array) -> pa.Array:
        own = hmac.new(key, kind.encode() + b":", hashlib.sha256)

        def one(text: str | None) -> str | None:
            if text is None:
                return None
            digest = own.copy()
            digest.update(text.encode())
            return digest.hexdigest()

        return pa.array([one(text) for text in values.to_pylist()], pa.string())

    return reference(value)


def write_pseudonymised(enriched: DataFrame, key: bytes, output_path: str) -> None:
    """Writes enriched records, partitioned by event_date, with references in
    place of transaction and customer ids. The same id has the same reference
    under the same key in every export, and another under any other key."""
    named = enriched.select(
        *(pseudonym(F.col(c), c, key).alias(REFERENCES[c]) if c in REFERENCES else F.col(c) for c in ENRICHED_COLUMNS)
    )
    named.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(output_path)


def read_pseudonymised(spark: SparkSession, path: str) -> DataFrame:
    """The export, event_date restored as a date column."""
    fields = ", ".join(f"{REFERENCES.get(f.name, f.name)} {f.dataType.simpleString()}" for f in ENRICHED_SCHEMA)
    return spark.read.schema(fields).parquet(path).select(*EXPORT_COLUMNS)


def write_repairs(lines: DataFrame, root: str) -> None:
    """Repairs the rejected records of the landing files. Below ``root``:
    ``repaired`` (records that are valid now, with their file and line), ``landing``
    (the same as headered CSV for the batch job) and ``quarantine`` (those that stay
    rejected, with the first rule they break). Running again replaces all three, so
    no record is repaired twice."""
    attempts = staged(attempted_repairs(lines), "repairs")
    repaired_records(attempts).write.mode("overwrite").parquet(f"{root}/repaired")
    repaired = read_repaired(lines.sparkSession, root)
    options = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    repaired.select(*RECORD_COLUMNS).write.mode("overwrite").options(**options).csv(f"{root}/landing")
    write_quarantine(beyond_repair(attempts), f"{root}/quarantine")


def read_repaired(spark: SparkSession, root: str) -> DataFrame:
    """The repaired records with their file, line, date and net amount."""
    rows = spark.read.parquet(f"{root}/repaired")
    return rows.select(*FILE_COLUMNS[:2], *RECORD_COLUMNS, "event_date", "net_amount")
