"""Near-duplicate documents by SimHash, found with a Gray-order hierarchical index.

Fingerprints that differ in few bits agree in most blocks of bits.  Every choice of
leading blocks gives one table: the codes with those blocks moved to the front, in
Gray order, so that codes with equal leading blocks stand together.  Spark sorts the
tables by range, and each page of neighbouring codes gets an index: the bits that a
group of codes share are moved up to the group's node, and a search adds up the
differences on the way down and leaves a group as soon as they exceed the radius.

Within a page only the connections are kept (each code to the first of its group), so
large groups of similar documents give as many links as codes, not as many as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipster.llm.components import components
from tipster.session import ensure_checkpoint_dir, work_dir

SEED = 42
PAGE = 4096
FAN = 8
QUERIES = 512
HASHES_AT_ONCE = 1 << 16
TOP = np.uint64(1 << 63)


def simhash(text: str | None, width: int) -> int:
    """The 64-bit SimHash of a text's word shingles, each as often as it occurs.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text of
    fewer words than ``width`` is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    first, last = starts[: max(1, len(words) - width + 1)].tolist(), ends[min(width, len(words)) - 1:].tolist()
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(first), HASHES_AT_ONCE):
        spans = zip(first[at: at + HASHES_AT_ONCE], last[at: at + HASHES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(first), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str, width: int, name: str) -> DataFrame:
    """The rows with their text's SimHash as a signed long."""
    def column(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), width) for t in texts], "<u8").view("<i8"))
    return docs.withColumn(name, F.arrow_udf(column, "long")(F.col(text)))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The places of codes in the Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _moves(radius: int) -> list[tuple[list[tuple[int, int]], int]]:
    """For each table the bit ranges (from, size) in their new order, and the leading bits."""
    count = radius + 2
    edges = [64 * i // count for i in range(count + 1)]
    blocks = [(a, b - a) for a, b in zip(edges, edges[1:])]
    tables = []
    for chosen in combinations(range(count), 2):
        rest = [b for i, b in enumerate(blocks) if i not in chosen]
        tables.append(([blocks[i] for i in chosen] + rest, sum(blocks[i][1] for i in chosen)))
    return tables


def _permuted(codes: np.ndarray, ranges: list[tuple[int, int]]) -> np.ndarray:
    out = np.zeros_like(codes)
    for at, size in ranges:
        out = (out << np.uint64(size)) | ((codes >> np.uint64(at)) & np.uint64((1 << size) - 1))
    return out


def _restored(codes: np.ndarray, ranges: list[tuple[int, int]]) -> np.ndarray:
    out = np.zeros_like(codes)
    for at, size in reversed(ranges):
        out |= (codes & np.uint64((1 << size) - 1)) << np.uint64(at)
        codes = codes >> np.uint64(size)
    return out


class GrayIndex:
    """A hierarchy over codes in Gray order; each node holds the bits that only its group shares."""

    def __init__(self, codes: np.ndarray):
        self.size = len(codes)
        shared, bits = np.full(len(codes), ~np.uint64(0)), codes
        levels = [(shared, bits)]
        while len(bits) > FAN:
            at = np.arange(0, len(bits), FAN)
            all_set = np.bitwise_and.reduceat(bits, at)
            all_clear = np.bitwise_and.reduceat(shared & ~bits, at)
            shared, bits = all_set | all_clear, all_set
            levels.append((shared, bits))
        self.levels = []
        for k, (shared, bits) in enumerate(levels):
            if k + 1 < len(levels):
                above = np.repeat(levels[k + 1][0], FAN)[: len(shared)]
                shared = shared & ~above
            self.levels.append((shared, bits))

    def search(self, codes: np.ndarray, radius: int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query number, place) within the radius, places from ``low`` to below ``high`` of the query."""
        top = len(self.levels[-1][0])
        query, node = np.repeat(np.arange(len(codes)), top), np.tile(np.arange(top), len(codes))
        apart = np.zeros(len(query), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            shared, bits = self.levels[k]
            span = FAN**k
            keep = (node * span < high[query]) & ((node + 1) * span > low[query])
            query, node, apart = query[keep], node[keep], apart[keep]
            apart = apart + np.bitwise_count((codes[query] ^ bits[node]) & shared[node])
            keep = apart <= radius
            query, node, apart = query[keep], node[keep], apart[keep]
            if k:
                query, apart = np.repeat(query, FAN), np.repeat(apart, FAN)
                node = (node[:, None] * FAN + np.arange(FAN)).ravel()
                keep = node < len(self.levels[k - 1][0])
                query, node, apart = query[keep], node[keep], apart[keep]
        return query, node


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (each the least place of its group) after the pairs are joined too."""
    while len(a):
        one, two = label[a], label[b]
        apart = one != two
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(label, np.maximum(one, two), np.minimum(one, two))
        while not np.array_equal(further := label[label], label):
            label = further
    return label


def _joined(codes: np.ndarray, index: GrayIndex, queries: np.ndarray, radius: int,
            low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Group labels of the codes after the queries (places in codes) have been searched."""
    label = np.arange(len(codes))
    offset = len(codes) - index.size
    for at in range(0, len(queries), QUERIES):
        some = queries[at: at + QUERIES]
        found, place = index.search(codes[some], radius, low[some], high[some])
        label = _merge(label, some[found], place + offset)
    return label


def _links(codes: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    member = np.flatnonzero(label != np.arange(len(codes)))
    return codes[member], codes[label[member]]


def _page_links(tables: list, radius: int, table: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Connections in a page between codes with equal leading bits."""
    ranges, lead = tables[table]
    key = codes >> np.uint64(64 - lead)
    change = np.flatnonzero(key[1:] != key[:-1]) + 1
    ends = np.repeat(np.append(change, len(key)), np.diff(np.concatenate([[0], change, [len(key)]])))
    places = np.arange(len(codes))
    label = _joined(codes, GrayIndex(codes), places[ends > places + 1], radius, places + 1, ends)
    return _links(_restored(codes, ranges), label)


FOUND = "a long, b long, `table` int, lead long, codes binary"


def _rows(a=(), b=(), table=None, lead=None, codes=None) -> pa.RecordBatch:
    """Links, or one part of a run of codes with equal leading bits."""
    if codes is None:
        n = len(a)
        columns = [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.nulls(n, pa.int32()),
                   pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary())]
    else:
        columns = [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([table], pa.int32()),
                   pa.array([lead], pa.int64()), pa.array([codes.tobytes()], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["a", "b", "table", "lead", "codes"])


def _index_pages(radius: int):
    tables = _moves(radius)

    def page(table: int, ranks: np.ndarray) -> Iterator[pa.RecordBatch]:
        codes = ranks ^ (ranks >> np.uint64(1))
        a, b = _page_links(tables, radius, table, codes)
        if len(a):
            yield _rows(a, b)
        key = codes >> np.uint64(64 - tables[table][1])
        for k in dict.fromkeys((int(key[0]), int(key[-1]))):  # runs that may go on in other pages
            yield _rows(table=table, lead=k, codes=codes[key == np.uint64(k)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_table, kept = -1, np.zeros(0, np.uint64)
        for batch in batches:
            table = batch.column(0).to_numpy()
            ranks = batch.column(1).to_numpy().view(np.uint64) ^ TOP
            cuts = np.flatnonzero(np.diff(table)) + 1
            for some, part in zip(np.split(table, cuts), np.split(ranks, cuts)):
                if not len(some):
                    continue
                if some[0] != kept_table and len(kept):
                    yield from page(kept_table, kept)
                    kept = kept[:0]
                kept_table, kept = int(some[0]), np.concatenate([kept, part])
                while len(kept) > PAGE:
                    yield from page(kept_table, kept[:PAGE])
                    kept = kept[PAGE:]
        if len(kept):
            yield from page(kept_table, kept)
    return run


def _across(radius: int):
    tables = _moves(radius)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table, one, two in zip(*(c.to_pylist() for c in batch.columns)):
                one, two = np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)
                codes, zeros = np.concatenate([one, two]), np.zeros(len(one), np.int64)
                label = _joined(codes, GrayIndex(two), np.arange(len(one)), radius, zeros, zeros + len(two))
                a, b = _links(_restored(codes, tables[table][0]), label)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
    return run


def fingerprint_links(codes: DataFrame, radius: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect exactly the fingerprints linked by steps of at most ``radius`` bits.

    ``codes`` has one long column ``fp`` of distinct values.  Runs of equal leading bits
    that fill several pages are compared page against page, so no task holds more than two.
    """
    if not 0 <= radius <= 14:
        raise ValueError("radius must be from 0 to 14 bits")
    tables = _moves(radius)

    def permute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for table, (ranges, _) in enumerate(tables):
                ranks = (gray_rank(_permuted(own, ranges)) ^ TOP).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), table, np.int32)), pa.array(ranks)],
                                                 ["table", "rank"])

    ranked = codes.select("fp").mapInArrow(permute, "`table` int, `rank` long")
    ordered = ranked.repartitionByRange("table", "rank").sortWithinPartitions("table", "rank")
    found = ordered.mapInArrow(_index_pages(radius), FOUND).checkpoint()
    parts = found.where("codes is not null").select("table", "lead", "codes", F.xxhash64("codes").alias("part"))
    other = parts.select("table", "lead", F.col("codes").alias("others"), F.col("part").alias("other"))
    crossing = parts.join(other, ["table", "lead"]).where("part < other").select("table", "codes", "others")
    return found.where("a is not null").select("a", "b").unionByName(crossing.mapInArrow(_across(radius), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                          width: int = 4, radius: int = 4) -> DataFrame:
    """``id_column``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row.

    The component is the least id reachable over fingerprints at most ``radius`` bits
    apart.  Null and blank texts have the fingerprint 0 and link like any other.  Repeated
    rows each give a row; null ids count only where a component has no other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = with_fingerprint(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")), "text", width, "fp")
    rows = rows.select("id", "fp").checkpoint()
    component = fingerprint_components(rows, radius)
    return rows.join(component, "fp").select(F.col("id").alias(id_column),
                                             F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def fingerprint_components(rows: DataFrame, radius: int) -> DataFrame:
    """``fp``, ``component`` and ``component_id`` for each distinct fingerprint of rows with ``id`` and ``fp``.

    ``component`` is a fingerprint of the group and names it; ``component_id``, its least
    id, is null for groups without ids, and groups whose rows share an id can share it.
    """
    codes = rows.groupBy("fp").agg(F.min("id").alias("first")).checkpoint()
    linked = components(fingerprint_links(codes, radius)).withColumnRenamed("node", "fp")
    group = F.coalesce("component", "fp")
    named = codes.join(linked, "fp", "left").select("fp", "first", group.alias("component"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return named.join(least, "component").select("fp", "component", "component_id")


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                      width: int = 4, radius: int = 4) -> DataFrame:
    """The documents, with only the one of the least id from every near-duplicate group.

    All columns stay as they are.  Of rows that share the least id one is kept, and a group
    without ids keeps one row.  The rows are written with their fingerprints first, so that each
    text is read by Python once; groups are then told apart by numbers alone.
    """
    path = work_dir(docs.sparkSession, "fingerprinted")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(text).alias("text"),
                       F.monotonically_increasing_id().alias("number"))
    with_fingerprint(rows, "text", width, "fp").drop("text").write.parquet(path)
    held = docs.sparkSession.read.parquet(path)
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "number")).alias("first")
    codes = held.groupBy("fp").agg(first).checkpoint()
    linked = components(fingerprint_links(codes, radius)).withColumnRenamed("node", "fp")
    group = F.coalesce("component", "fp").alias("component")
    kept = codes.join(linked, "fp", "left").select(group, "first").groupBy("component").agg(F.min("first").alias("first"))
    return held.join(kept.select("first.number"), "number", "left_semi").select("row.*")
