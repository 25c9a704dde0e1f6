"""Packing token ids into training sequences of one length by concatenating
all documents and cutting.

A first pass encodes each task's documents and writes their ids with a running
count; one sum a task then gives every task its offset in the whole stream, and
a second pass cuts each document where the stream crosses a sequence's end. No
text is shuffled, only the last sequence has room left, and every piece records
where it came from and where it went.

Null text counts as empty, so such a document is its end id alone. Repeated
rows and null ids are packed like any other row, other columns are ignored, and
an empty input gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.bitpack import id_width, pack_ids, unpack_ids
from ledgerline.llm.subword import piece_encoder
from ledgerline.llm.token_blocks import running_starts
from ledgerline.session import work_dir

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_STREAM_SCHEMA = "part int, doc_id long, before long, n_tokens long, width int, packed binary"


def pack_sequences(docs: DataFrame, tokenizer_json: str, end_id: int, sequence_tokens: int = 4096) -> DataFrame:
    """One row a piece of a document (doc_id, text): its start and length in
    the document, the document's tokens, the sequence and the offset in it,
    and its ids (little-endian unsigned 32-bit)."""
    spark = docs.sparkSession

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_json)
        width = id_width(max(encoder.vocab_size, end_id + 1))
        end = np.array([end_id], "<u4").tobytes()
        part, held = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                ids = [np.frombuffer(x + end, "<u4") for x in encoder.encode(some.column(1).to_pylist())]
                sizes = np.array([len(x) for x in ids], "i8")
                before = held + np.cumsum(sizes) - sizes
                held += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(ids), part, "i4")),
                        some.column(0).cast(pa.int64()),
                        pa.array(before),
                        pa.array(sizes),
                        pa.array(np.full(len(ids), width, "i4")),
                        pa.array([pack_ids(x, width) for x in ids], pa.binary()),
                    ],
                    ["part", "doc_id", "before", "n_tokens", "width", "packed"],
                )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                for doc_id, begin, size, width, packed in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    first, last = begin // sequence_tokens, (begin + size - 1) // sequence_tokens
                    for sequence in range(first, last + 1):
                        start = max(0, sequence * sequence_tokens - begin)
                        stop = min(size, (sequence + 1) * sequence_tokens - begin)
                        ids = unpack_ids(packed, width, start, stop - start).tobytes()
                        rows.append((doc_id, start, stop - start, size, sequence, (begin + start) % sequence_tokens, ids))
                types = [pa.int64()] * 6 + [pa.binary()]
                names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    path = work_dir(spark, "token-stream")
    docs.select("doc_id", "text").mapInArrow(encode, _STREAM_SCHEMA).write.parquet(path)
    stream = spark.read.schema(_STREAM_SCHEMA).parquet(path)
    starts = running_starts(stream, "part", "n_tokens")
    return (
        stream.join(F.broadcast(starts), "part")
        .select("doc_id", F.col("before") + F.col("part_start"), "n_tokens", "width", "packed")
        .mapInArrow(cut, PIECE_SCHEMA)
    )
