"""Packing token sequences into windows of fixed capacity.

A document is tokenised and closed with an end id. Stretches as long as a
window fill one each; the rest is cut into pieces of at most ``PIECE`` ids.
Karmarkar-Karp multiway differencing then deals the pieces of
a block to windows: every piece starts as a partial partition, and the two
partial partitions with the largest imbalance are merged, the fullest window
of one with the emptiest of the other, until one is left. Its windows are
nearly equal. If the fullest exceeds the capacity, one window is added.

Blocks are cut from the documents as a task reads them, so nothing is
shuffled and memory is bounded by one block. A lost task repeats its blocks
with the same result, as window ids come from the partition and the order in
it. Defined results: a null text counts as empty and gives its end id alone;
repeated rows are packed again; an empty table gives no pieces.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.texts import table, text_of
from postpulse.llm.tokens import document_ids, tokenizer_definition

CAPACITY = 1024
PIECE = 256
WINDOWS = 64
END_ID = 0
SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


def balance(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` dealt to as few near-equal windows as hold them."""
    count = max(1, -(-sum(lengths) // capacity))
    while True:
        windows = difference(lengths, count)
        if max((sum(lengths[i] for i in w) for w in windows), default=0) <= capacity:
            return [w for w in windows if w]
        count += 1


def difference(lengths: list[int], count: int) -> list[list[int]]:
    """Karmarkar-Karp: ``count`` windows with sums as equal as merging by the
    largest imbalance makes them."""
    # A partial partition is a row of window sums, smallest first, less the smallest.
    sums = np.zeros((len(lengths), count), dtype=np.int64)
    sums[:, -1] = lengths
    heap = [(-n, i) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        merged = sums[a] + sums[b, ::-1]
        order = merged.argsort(kind="stable")
        sums[a] = merged[order] - merged[order[0]]
        merges.append((a, b, order))
        heapq.heappush(heap, (-int(sums[a, -1]), a))
    # Undo the merges from the last one on to learn where each window ended up.
    place = np.tile(np.arange(count), (len(lengths), 1))
    for a, b, order in reversed(merges):
        before = np.empty(count, dtype=np.int64)
        before[order] = place[a]
        place[a], place[b] = before, before[::-1]
    windows: list[list[int]] = [[] for _ in range(count)]
    for item, window in enumerate(place[:, -1].tolist()):
        windows[window].append(item)
    return windows


def pack_batches(batches: Iterator[pd.DataFrame], definition: bytes, capacity: int, piece: int) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in SCHEMA.split(", ")]
    next_id = TaskContext.get().partitionId() << 40
    end = END_ID.to_bytes(4, "little")
    full: list[tuple] = []
    pieces: list[tuple] = []
    held = 0

    def packed() -> Iterator[tuple]:
        nonlocal next_id
        for window in balance([p[2] for p in pieces], capacity):
            offset = 0
            for i in window:
                yield (*pieces[i], next_id, offset)
                offset += pieces[i][2]
            next_id += 1

    for batch in batches:
        for doc_id, text in zip(batch.doc_id, batch.text):
            ids = document_ids(text, definition).tobytes() + end
            total, start = len(ids) // 4, 0
            while start < total:
                length = min(capacity if total - start >= capacity else piece, total - start)
                row = (doc_id, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), total)
                start += length
                if length == capacity:
                    full.append((*row, next_id, 0))
                    next_id += 1
                    continue
                pieces.append(row)
                held += length
                if held >= WINDOWS * capacity - piece:
                    full += packed()
                    pieces, held = [], 0
        yield pd.DataFrame(full, columns=columns)
        full = []
    yield pd.DataFrame(list(packed()) if pieces else [], columns=columns)


def pack(docs: DataFrame, definition: bytes, capacity: int = CAPACITY, piece: int = PIECE) -> DataFrame:
    """Every piece of every document with its window (``sequence_id``) and
    place in it. ``definition`` is the content of a rank file."""
    texts = docs.select(F.col("doc_id").cast("long"), text_of("text").alias("text"))
    return texts.mapInPandas(partial(pack_batches, definition=definition, capacity=capacity, piece=piece), SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 1024 ids."""
    return pack(table(spark, folder, "documents"), tokenizer_definition())
