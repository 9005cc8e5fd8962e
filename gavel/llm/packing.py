"""Packing documents into fixed-length training sequences: concatenate and cut.

The first pass encodes the documents and notes each partition's token total.
A prefix sum over these totals gives every document its place in one long
stream; the second pass cuts the stream every ``length`` tokens.  A document
that crosses a cut leaves a piece on either side, also across partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.tables import written
from gavel.llm.tokens import chunk_encoder, vocabulary_path

LENGTH = 4096
END = 2


def _encoded(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = chunk_encoder(path), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, counts = encoder.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), END).astype("<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16
                                                                else "<u4")
            ends = np.cumsum(counts + 1)
            edges = np.concatenate([[0], ends]) * ids.itemsize
            data = pa.Array.from_buffers(pa.large_binary(), len(counts), [
                None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(ids)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(counts), part)), pa.array(before + ends - counts - 1),
                 pa.array(counts + 1), data], ["doc_id", "part", "place", "doc_tokens", "tokens"])
            before += int(ends[-1]) if len(ends) else 0
    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = batch.column("doc_tokens").to_numpy()
            place = batch.column("place").to_numpy() + batch.column("before").to_numpy()
            pieces = (place + count - 1) // length - place // length + 1
            doc = np.repeat(np.arange(len(count)), pieces)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = place[doc] // length + nth
            begin = np.maximum(place[doc], sequence * length)
            size = np.minimum(place[doc] + count[doc], (sequence + 1) * length) - begin
            start = begin - place[doc]
            tokens = batch.column("tokens")
            ids = []
            for i, a, n in zip(doc.tolist(), start.tolist(), size.tolist(), strict=True):
                data = tokens[i].as_buffer()
                kind = np.dtype("<u2" if len(data) == 2 * count[i] else "<u4")
                ids.append(np.frombuffer(data, kind, n, a * kind.itemsize).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(size), pa.array(count[doc]),
                 pa.array(sequence), pa.array(begin - sequence * length), pa.array(ids, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
    return run


def pack(documents: DataFrame, length: int = LENGTH, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all ``documents`` (doc_id, text) in sequences of ``length`` tokens.

    A document's tokens end with id 2; a null or empty text has that id alone.
    One row per piece: doc_id, start (tokens of the document before the piece),
    length, doc_tokens, sequence_id, offset (in the sequence) and ids
    (little-endian unsigned 32-bit).  Only the last sequence can be short.
    Repeated rows and null ids are packed like any other row; other columns
    are ignored; an empty table has no pieces.
    """
    encoded = written(documents.select("doc_id", "text").mapInArrow(
        _encoded(vocabulary_path(tokenizer_dir)),
        "doc_id long, part long, place long, doc_tokens long, tokens binary"), "encoded")
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    before = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    return encoded.join(F.broadcast(before), "part").mapInArrow(
        _cut(length), "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids) with the tokens of each sequence's pieces in order."""
    return (pieces.groupBy("sequence_id")
            .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
            .select("sequence_id", F.expr("aggregate(parts.ids, X'', (all, x) -> all || x)").alias("ids")))
