"""Bounded, repeatable samples of rows to train on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the third of all ids that is kept from training."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def sample_ids(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of the rows: those whose id hashes lowest. The choice
    depends on ids alone, not on the rows' order or partitions."""
    return rows.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
