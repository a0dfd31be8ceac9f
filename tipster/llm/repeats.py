"""Passages that repeat across or within documents, by level-wise doubling.

Windows of half the length are looked at first.  Only where such a half repeats can the
whole window repeat, so only those places are extended to twice the length, and the words
of windows that repeat at full length go.

At the first level not every half is shipped.  In each full window the half with the least
hash speaks for it; two equal windows have the same one at the same place, so none is lost
while about one half in ten is sent.  Texts that are copies of each other count as one text
until the end, when all their windows repeat by definition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
AT_ONCE = 500_000  # windows dealt together
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


class Powers:
    """Powers of a number modulo 2^64, as many as the longest text so far needs."""

    def __init__(self, base: int):
        self.base, self.values = np.uint64(base), np.ones(1, np.uint64)

    def __getitem__(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            factors = np.full(max(n, 2 * len(self.values)), self.base)
            factors[0] = 1
            self.values = np.multiply.accumulate(factors)
        return self.values[:n]


UP, DOWN = Powers(MULTIPLIER), Powers(INVERSE)


def words_of(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space."""
    return (text or "").encode().split()


def window_hashes(words: list[bytes], width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` words, from sums over the joined bytes."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    joined = np.frombuffer(b" ".join(words), np.uint8)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[joined] * UP[len(joined)], dtype=np.uint64)])
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1]
    mixed = (sums[ends[width - 1:]] - sums[starts]) * DOWN[len(joined)][starts]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def speaking_halves(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the half windows that are the least in some full window."""
    half = (window + 1) // 2
    run = window - half + 1
    hashes = window_hashes(words, half)
    if len(hashes) < run:
        return np.zeros(0, np.int64), hashes[:0]
    least = np.pad(sliding_window_view(hashes, run).min(axis=1), run - 1)
    places = np.flatnonzero(sliding_window_view(least, run).max(axis=1) == hashes)
    return places, hashes[places]


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n places lie in a run of ``width`` from one of the starts."""
    change = np.zeros(n + width + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change)[:n] > 0


def _dealt(found: dict[int, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """The windows of some texts, with those of a common passage dealt to several hashes.

    Two or three windows with one hash keep it, and tell other tasks of the passage.  The next
    ones follow in groups of two or three, each with a hash of its own: a group is proof enough
    that its windows repeat, so no task gets all places of a passage.
    """
    places, hashes = (np.concatenate(c) for c in zip(*found.values()))
    keys = np.repeat(np.array(list(found), np.int64), [len(p) for p, _ in found.values()])
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    sizes = np.diff(np.append(first, len(hashes)))
    rank = np.arange(len(hashes)) - np.repeat(first, sizes)
    group = np.minimum(rank // 2, np.repeat(np.maximum(sizes // 2 - 1, 0), sizes))
    hashes = hashes + group.astype(np.uint64) * np.uint64(MULTIPLIER)
    return pa.RecordBatch.from_arrays([pa.array(keys[order]), pa.array(places[order].astype(np.int32)),
                                       pa.array(hashes.view(np.int64))], ["key", "place", "hash"])


def _windows(rows: DataFrame, find: Callable) -> DataFrame:
    """``key``, ``place`` and ``hash`` of the windows that ``find(text, *others)`` returns for each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = {}, 0
        for batch in batches:
            for key, *given in zip(*batch.columns):
                places, hashes = find(*(g.as_py() for g in given))
                if len(places):
                    found[key.as_py()] = places, hashes  # copies of a text count once
                    size += len(places)
                if size >= AT_ONCE:
                    yield _dealt(found)
                    found, size = {}, 0
        if found:
            yield _dealt(found)
    return rows.mapInArrow(run, "key long, place int, hash long")


def _repeated(windows: DataFrame) -> DataFrame:
    """For each text (``key``) the ``places`` of its windows that also stand at another place or in another text."""
    # Found and shuffled once for both uses, which needs the filters that Spark would add to one of them.
    windows = windows.where("key is not null and place is not null and hash is not null").repartition("hash")
    same = windows.groupBy("hash").agg(*(f(c).alias(f"{n}_{c}") for c in ("key", "place") for n, f in (("min", F.min), ("max", F.max))))
    several = same.where("min_key <> max_key or min_place <> max_place").select("hash")
    return windows.join(several, "hash").groupBy("key").agg(F.collect_set("place").alias("places"))


def remove_repeats(docs: DataFrame, window: int = 35, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the words of windows that also start anywhere else.

    Returns ``id_column``, ``n_words``, ``n_removed`` and ``kept`` (the words left, with one
    space between).  Windows are judged on the input.  Null texts have no words; repeated rows
    are copies of each other, so they lose every word if they have a full window.
    """
    half = (window + 1) // 2
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    halves = _windows(texts.select("key", "text"), lambda t: speaking_halves(words_of(t), window))
    copies = texts.groupBy("key").agg(F.count("*").alias("copies"), F.min("id").alias("first"))
    candidates = _repeated(halves).join(copies, "key")

    def extended(body: str, places: list[int], doc_id: int | None, first: int | None) -> tuple[np.ndarray, np.ndarray]:
        # One of a text's copies speaks for all.  Chosen here and not in the join, so that
        # this join and the last one read the same shuffled texts.
        if doc_id != first:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        hashes = window_hashes(words_of(body), window)
        back = window - half  # a full window starts at most this far before its half
        near = np.flatnonzero(covered(np.maximum(np.array(places) - back, 0), back + 1, len(hashes)))
        return near, hashes[near]

    some = texts.join(candidates, "key").select("key", "text", "places", "id", "first")
    full = _repeated(_windows(some, extended))
    judged = texts.join(copies.join(full, "key", "left").select("key", "copies", "places"), "key", "left")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, body, copied, places in zip(*batch.columns):
                words = words_of(body.as_py())
                gone = np.zeros(len(words), bool)
                if copied.as_py() > 1:
                    gone[:] = len(words) >= window
                elif places.is_valid:
                    gone = covered(places.values.to_numpy(), window, len(words))
                left = b" ".join([w for w, g in zip(words, gone.tolist()) if not g])
                rows.append((key.as_py(), len(words), int(gone.sum()), left.decode()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["id", "n_words", "n_removed", "kept"])

    kept = judged.select(F.col("id").cast("long"), "text", "copies", "places").mapInArrow(
        keep, "id long, n_words long, n_removed long, kept string")
    return kept.withColumnRenamed("id", id_column)
