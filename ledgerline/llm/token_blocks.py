"""Token ids of a corpus as a table of bit-packed blocks.

Documents are range-partitioned and sorted by id, and every task writes one
shard: blocks of whole documents in a row, each id in the fewest bits its
vocabulary needs. A block lists its documents and where each ends, so a reader
unpacks any one document, or a whole block, with a few numpy operations. Spark's
Parquet writer commits the blocks, so a task that is run again leaves no trace.
Only the shard totals, one row a task, are summed to give each document's place
in the whole corpus.

Null text counts as empty, so such a document holds the end id alone. Rows with
equal ids are all written, in order of their text; null ids come first. Other
columns of the input are ignored, and an empty input writes an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.bitpack import id_width, pack_ids, unpack_ids
from ledgerline.llm.subword import piece_encoder

BLOCK_TOKENS = 1 << 17
BLOCK_SCHEMA = (
    "shard int, first_token long, n_tokens long, width int,"
    " doc_ids array<long>, doc_ends array<long>, packed binary"
)


def write_token_blocks(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Writes ``docs`` (doc_id, text) to ``path`` in ascending order of id;
    each document's ids are followed by ``end_id``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_json)
        width = id_width(max(encoder.vocab_size, end_id + 1))
        end = np.array([end_id], "<u4").tobytes()
        shard, first = TaskContext.get().partitionId(), 0
        doc_ids, ends, parts, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            row = [shard, first, held, width, doc_ids, ends, pack_ids(ids, width)]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["shard", "first_token", "n_tokens", "width", "doc_ids", "doc_ends", "packed"]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        slices = (batch.slice(at, 256) for batch in batches for at in range(0, batch.num_rows, 256))
        for some in slices:
            for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist())):
                parts.append(ids + end)
                held += len(parts[-1]) // 4
                doc_ids.append(doc_id)
                ends.append(held)
                if held >= block_tokens:
                    yield block()
                    first += held
                    doc_ids, ends, parts, held = [], [], [], 0
        if held:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def running_starts(totals: DataFrame, part: str, count: str) -> DataFrame:
    """(part, part_start): how many tokens all earlier parts hold. ``totals``
    may have many rows a part; one row a part, that is one a task, remains
    for the running sum."""
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = totals.groupBy(part).agg(F.sum(count).alias("held"))
    return sums.select(part, F.coalesce(F.sum("held").over(before), F.lit(0)).alias("part_start"))


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """One row a document: doc_id, start (tokens of all documents before it),
    n_tokens and ids (little-endian unsigned 32-bit)."""
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    starts = running_starts(stored, "shard", "n_tokens")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                begin, width, doc_ids, ends, packed = (column[row].as_py() for column in batch.columns)
                ids = unpack_ids(packed, width, 0, ends[-1]).tobytes()
                starts = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, pa.int64()),
                        pa.array([begin + s for s in starts], pa.int64()),
                        pa.array([e - s for s, e in zip(starts, ends)], pa.int64()),
                        pa.array([ids[4 * s : 4 * e] for s, e in zip(starts, ends)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return (
        stored.join(F.broadcast(starts), "shard")
        .select((F.col("first_token") + F.col("part_start")).alias("begin"), "width", "doc_ids", "doc_ends", "packed")
        .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
    )
