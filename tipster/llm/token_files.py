"""Token files: documents' ids in Simple-8b words.

A 64-bit word holds a 4-bit selector and 60 bits of payload; the selector says how many
ids of what width the payload packs.  Ids of 60 bits or more are escaped: they stand as
0 in the words and are listed beside them.  Blocks of 1024 ids start at a new word and
their first words are listed, so that any block can be decoded alone and a whole
document is decoded selector by selector in array operations.

The files are Parquet, one row a document in ascending id order, so any store that Spark
reaches can hold them and a lost task is written again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipster.llm.ordering import order_key
from tipster.llm.tokens import TokenIds

# Selector: ids in a word, bits of each.
SELECTORS = [(240, 0), (120, 0), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6),
             (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
BLOCK = 1024
AT_ONCE = 256  # documents coded together
WIDEST = np.uint64(1 << 60)
FILE = "id long, start long, n_tokens long, words binary, blocks binary, escapes binary"


Coded = tuple[np.ndarray, np.ndarray, np.ndarray]


def encode(parts: list[np.ndarray]) -> list[Coded]:
    """For each document's ids: words, the first word of each block, and escapes as (place, id) pairs.

    The documents are coded in the same array operations; each starts at a word of its own.
    """
    sizes = np.array([len(part) for part in parts], np.int64)
    doc_end = np.cumsum(sizes)
    doc_start = doc_end - sizes
    ids = np.concatenate([*parts, np.zeros(0, np.uint64)]).astype(np.uint64)
    n = len(ids)
    escaped = np.flatnonzero(ids >= WIDEST)
    escapes = np.stack([escaped.astype(np.uint64), ids[escaped]], axis=1)
    ids[escaped] = 0
    places = np.arange(n)
    within = (places - np.repeat(doc_start, sizes)) % BLOCK
    block_end = np.minimum(places - within + BLOCK, np.repeat(doc_end, sizes))
    first = within == 0
    # The bits of each id, a block apart from the next by zeros, so that no selector looks beyond its block.
    apart = places + SELECTORS[0][0] * (np.cumsum(first) - 1)
    widest = np.zeros(n + SELECTORS[0][0] * int(first.sum()), np.uint8)
    widest[apart] = np.frexp(ids.astype(float))[1]
    choice = np.full(len(widest), len(SELECTORS) - 1, np.uint8)
    for selector in range(len(SELECTORS) - 2, -1, -1):
        count, bits = SELECTORS[selector]
        more = count - SELECTORS[selector + 1][0]
        np.maximum(widest[:-more], widest[more:], out=widest[:-more])  # now of ``count`` ids from each place
        choice -= widest <= bits  # what fits a selector also fits all after it
    choice = choice[apart]
    taken = np.minimum(np.array([count for count, _ in SELECTORS])[choice], block_end - places)
    at, begins, inside = np.flatnonzero(first), np.zeros(n, bool), np.append(~first, False)
    while len(at):  # from word to word, in all blocks side by side
        begins[at] = True
        at = at + taken[at]
        at = at[inside[at]]
    starts = np.flatnonzero(begins)
    chosen, lengths = choice[starts], taken[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    if n:
        widths = np.array([bits for _, bits in SELECTORS])[chosen]
        shifts = (places - np.repeat(starts, lengths)) * np.repeat(widths, lengths)
        words |= np.bitwise_or.reduceat(ids << shifts.astype(np.uint64), starts)
    first_word, last_word = np.searchsorted(starts, doc_start), np.searchsorted(starts, doc_end)
    blocks = np.searchsorted(starts, np.flatnonzero(first))
    block_cuts = np.cumsum(-(-sizes // BLOCK))
    escape_cuts = np.searchsorted(escaped, doc_end)
    coded, block, escape = [], 0, 0
    for start, a, b, next_block, next_escape in zip(doc_start, first_word, last_word, block_cuts, escape_cuts):
        own = escapes[escape:next_escape] - np.array([start, 0], np.uint64)
        coded.append((words[a:b], (blocks[block:next_block] - a).astype(np.uint32), own))
        block, escape = next_block, next_escape
    return coded


def decode(parts: list[Coded], sizes: list[int]) -> list[np.ndarray]:
    """The ids that ``encode`` was given, documents together."""
    sizes = np.array(sizes, np.int64)
    doc_end = np.cumsum(sizes)
    doc_start = doc_end - sizes
    out = np.zeros(int(sizes.sum()), np.uint64)
    if len(out):
        words = np.concatenate([w for w, _, _ in parts])
        word_counts = np.array([len(w) for w, _, _ in parts])
        block_counts = np.array([len(b) for _, b, _ in parts])
        blocks = np.concatenate([b for _, b, _ in parts]) + np.repeat(np.cumsum(word_counts) - word_counts, block_counts)
        number = np.arange(len(blocks)) - np.repeat(np.cumsum(block_counts) - block_counts, block_counts)
        block_start = np.repeat(doc_start, block_counts) + number * BLOCK
        block_end = np.minimum(block_start + BLOCK, np.repeat(doc_end, block_counts))
        selector = (words >> np.uint64(60)).astype(np.int64)
        counts = np.array([c for c, _ in SELECTORS])[selector]
        before = np.cumsum(counts) - counts
        block = np.repeat(np.arange(len(blocks)), np.diff(np.append(blocks, len(words))))
        first = block_start[block] + before - before[blocks[block]]
        end = block_end[block]
        for s, (count, bits) in enumerate(SELECTORS):
            own = np.flatnonzero(selector == s)
            if bits and len(own):
                places = first[own, None] + np.arange(count)
                values = (words[own, None] >> (np.arange(count) * bits).astype(np.uint64)) & np.uint64((1 << bits) - 1)
                real = places < end[own, None]
                out[places[real]] = values[real]
    found = [out[a:b] for a, b in zip(doc_start, doc_end)]
    for ids, (_, _, escapes) in zip(found, parts):
        if len(escapes):
            ids[escapes[:, 0].astype(np.int64)] = escapes[:, 1]
    return found


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0,
                      id_column: str = "doc_id", text: str = "text") -> None:
    """Writes every document's ids and its end id below ``path``, in ascending id order.

    Null texts are empty, null ids come first, rows with equal ids are ordered by text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, start = TokenIds.of(shared.value), 0
        for batch in batches:
            for at in range(0, batch.num_rows, AT_ONCE):
                part, rows = batch.slice(at, AT_ONCE), []
                found = [np.frombuffer(ids + end, "<u4") for ids in tokens.encode(t.as_py() for t in part.column(1))]
                for key, ids, coded in zip(part.column(0).to_pylist(), found, encode(found)):
                    rows.append((key, start, len(ids), *(x.tobytes() for x in coded)))
                    start += len(ids)
                kinds = [pa.int64()] * 3 + [pa.binary()] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["id", "start", "n_tokens", "words", "blocks", "escapes"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange(order_key("id")).sortWithinPartitions("id", "text")
    ordered.mapInArrow(run, FILE).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (binary, unsigned 32-bit)."""
    rows = spark.read.schema(FILE).parquet(path).withColumn("file", F.col("_metadata.file_path"))
    files = rows.groupBy("file").agg(F.min(order_key("id")).alias("first"), F.sum("n_tokens").alias("n"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def column(words: pa.Array, blocks: pa.Array, escapes: pa.Array, n: pa.Array) -> pa.Array:
        parts = [(np.frombuffer(w.as_buffer(), "<u8"), np.frombuffer(b.as_buffer(), "<u4"),
                  np.frombuffer(e.as_buffer(), "<u8").reshape(-1, 2)) for w, b, e in zip(words, blocks, escapes)]
        sizes = n.to_pylist()
        found = (ids for at in range(0, len(parts), AT_ONCE) for ids in decode(parts[at: at + AT_ONCE], sizes[at: at + AT_ONCE]))
        return pa.array([ids.astype("<u4").tobytes() for ids in found], pa.binary())

    ids = F.arrow_udf(column, "binary")("words", "blocks", "escapes", "n_tokens")
    return rows.join(files, "file").select("id", (F.col("before") + F.col("start")).alias("start"),
                                                        "n_tokens", ids.alias("ids"))


def ids_crc32(ids: pa.Array) -> pa.Array:
    return pa.array([zlib.crc32(i.as_buffer()) for i in ids], pa.int64())
