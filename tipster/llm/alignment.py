"""Alignment of two tokenizers: which ids of one stand where which ids of the other stand.

A text's tokens by a byte-level vocabulary (A) and a word-piece vocabulary (B) cover the same
bytes.  All tokens are sorted by their start; where a start reaches the furthest end so far,
tokens of both sides end together and a new group begins.  Within a group every A token is
linked to every B token.

Both vocabularies always cut before a single space between words, so a text is a row of
pieces cut there, and each distinct piece is encoded and aligned once per Python worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Any character and all after it but a single space with other characters on both sides.
PIECE = re.compile(r"(?s).(?:[^ ]++|(?<=\s) | (?!\S))*+")
WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
REMEMBERED = 200_000  # pieces
AT_ONCE = 1_000_000  # characters
HELD = 2_000_000  # distinct pairs counted before they are passed on
FREQUENT = 50_000
NO_IDS = np.zeros(0, np.int64)
ALIGNED = ("row long, id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs binary, times binary")


class Aligned(NamedTuple):
    """Tokens, groups and links of a text; ``pairs`` holds distinct links as A id * 2**32 + B id."""

    n_a: int
    n_b: int
    n_groups: int
    n_links: int
    groups: str
    pairs: bytes
    times: bytes


NOTHING = Aligned(0, 0, 0, 0, "", b"", b"")


def _flat(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64, sum(map(len, lists)))


def align(a: list[list[int]], b: list[list[int]], size_a: np.ndarray, size_b: np.ndarray) -> list[Aligned]:
    """Aligns texts, each given by its ids on both sides; ``size_a`` and ``size_b`` are the ids' bytes.

    Both sides of a text must cover the same number of bytes.  ``groups`` lists the groups as
    ``a,a|b;``.
    """
    if not a:
        return []
    one, two = _flat(a), _flat(b)
    end = np.concatenate([np.cumsum(size_a[one]), np.cumsum(size_b[two])])
    start = end - np.concatenate([size_a[one], size_b[two]])
    side = np.repeat([0, 1], [len(one), len(two)])
    order = np.lexsort((side, start))
    furthest = np.maximum.accumulate(end[order])
    opens = np.append(True, start[order][1:] >= furthest[:-1])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens) - 1

    listed = np.lexsort((start, side, group))
    kind = (group * 2 + side)[listed]
    step = np.append(np.diff(kind), 1)
    last_b = side[listed] == 1
    marks = np.where(step == 0, ",", np.where(last_b, ";", "|")).tolist()
    names = [f"{i}{mark}" for i, mark in zip(np.concatenate([one, two])[listed].tolist(), marks)]

    sizes = [np.fromiter(map(len, lists), np.int64, len(lists)) for lists in (a, b)]
    ends_a = np.cumsum(sizes[0])
    token_cuts = np.append(0, np.cumsum(sizes[0] + sizes[1])).tolist()
    group_cuts = np.append(group[ends_a - sizes[0]], group.max() + 1)

    (group_a, id_a, count_a), (group_b, id_b, count_b) = (
        (key >> 32, key & 0xFFFFFFFF, count) for key, count in
        (np.unique((of << 32) | ids, return_counts=True) for of, ids in ((group[:len(one)], one), (group[len(one):], two))))
    first_b = np.searchsorted(group_b, np.arange(group_cuts[-1] + 1))
    repeats = np.diff(first_b)[group_a]
    at_a = np.repeat(np.arange(len(group_a)), repeats)
    at_b = np.arange(len(at_a)) - np.repeat(np.cumsum(repeats) - repeats, repeats) + first_b[group_a][at_a]
    pairs, times = (id_a[at_a] << 32) | id_b[at_b], count_a[at_a] * count_b[at_b]
    links = np.append(0, np.cumsum(times))
    link_cuts = np.searchsorted(group_a[at_a], group_cuts)
    found = []
    for k in range(len(a)):
        own = slice(link_cuts[k], link_cuts[k + 1])
        found.append(Aligned(len(a[k]), len(b[k]), int(group_cuts[k + 1] - group_cuts[k]),
                             int(links[own.stop] - links[own.start]), "".join(names[token_cuts[k]: token_cuts[k + 1]]),
                             pairs[own].tobytes(), times[own].tobytes()))
    return found


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary.

    Printable Latin-1 characters stand for their own bytes, and the characters from 256 on
    for the other bytes in ascending order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    found = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        found[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return found


class TokenAligner:
    """Aligns texts by two vocabularies; one instance a worker and pair of vocabularies."""

    workers: dict[int, TokenAligner] = {}

    def __init__(self, vocabulary: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(vocabulary), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        self.bytes_a = byte_level_tokens(self.a.get_vocab())
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace(WORD_START, " ").encode()
                        for i, name in enumerate(names)]
        self.size_a, self.size_b = (np.fromiter(map(len, tokens), np.int64) for tokens in (self.bytes_a, self.bytes_b))
        across = any(WORD_START in name.lstrip(WORD_START) for name in names)
        self.piece = re.compile("(?s).+") if across else PIECE
        self.known: dict[str, Aligned | None] = {}

    @classmethod
    def of(cls, vocabulary: str, model: bytes) -> TokenAligner:
        key = hash((vocabulary, model))
        if key not in cls.workers:
            cls.workers[key] = cls(vocabulary, model)
        return cls.workers[key]

    def _learn(self, pieces: list[str], known: dict[str, Aligned | None]) -> None:
        found_a = [found.ids for found in self.a.encode_batch_fast(pieces, add_special_tokens=False)]
        found_b = self.b.encode([piece[1:] for piece in pieces], num_threads=1)  # B puts a space before a text itself
        same, one, two = [], [], []
        for piece, a, b in zip(pieces, found_a, found_b):
            if (b"".join([self.bytes_a[i] for i in a]) == piece.encode() == b"".join([self.bytes_b[i] for i in b])):
                same.append(piece), one.append(a), two.append(b)
            else:
                known[piece] = None
        known.update(zip(same, align(one, two, self.size_a, self.size_b)))

    def align(self, texts: Iterable[str | None]) -> Iterator[list[Aligned]]:
        """Each text's alignment, in lists that cover about ``AT_ONCE`` characters."""
        held, size = [], 0
        for text in texts:
            held.append(self.piece.findall(" " + text) if text else [])
            size += len(text or "")
            if size >= AT_ONCE:
                yield self._align(held)
                held, size = [], 0
        if held:
            yield self._align(held)

    def _align(self, texts: list[list[str]]) -> list[Aligned]:
        distinct = set().union(*texts)
        new = [piece for piece in distinct if piece not in self.known]
        known = self.known
        if len(known) + len(new) > REMEMBERED:  # the first pieces seen are the common ones; the rest is forgotten again
            known = {piece: known[piece] for piece in distinct if piece in known}
        self._learn(new, known)
        return [_joined([known[piece] for piece in pieces]) for pieces in texts]


def _joined(parts: list[Aligned | None]) -> Aligned:
    """The alignment of a text from those of its pieces; nothing where a piece's bytes differ."""
    if not parts or None in parts:
        return NOTHING
    n_a, n_b, n_groups, n_links, groups, pairs, times = zip(*parts)
    distinct, place = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, place, np.frombuffer(b"".join(times), np.int64))
    return Aligned(sum(n_a), sum(n_b), sum(n_groups), sum(n_links), "".join(groups)[:-1], distinct.tobytes(), total.tobytes())


def align_documents(docs: DataFrame, vocabulary: str, model: bytes, id_column: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Each document's token groups by a byte-level vocabulary (A) and a sentencepiece model (B).

    ``groups`` lists the groups of A and B ids as ``a1,a2|b1;a3|b2,b3``; ``pairs`` holds the
    distinct linked pairs (64-bit, A id * 2**32 + B id) and ``times`` how often each occurs.
    ``row`` numbers the rows.  Null and empty texts, and texts that one side does not give back
    byte for byte, have no tokens.  Repeated rows each give a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner.of(*shared.value)
        names = ["row", "id", *Aligned._fields]
        for batch in batches:
            at = 0
            for part in aligner.align(t.as_py() for t in batch.column(2)):
                own = [batch.column(0).slice(at, len(part)), batch.column(1).slice(at, len(part))]
                kinds = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays(own + [pa.array(c, k) for c, k in zip(zip(*part), kinds)], names)
                at += len(part)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"),
                       F.col(text).alias("text"))
    return rows.mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``n``: how many documents link it, and ``best``: whether no pair of its A id has more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts = NO_IDS, NO_IDS
        for batch in batches:
            pairs = np.concatenate([held, *(np.frombuffer(p.as_buffer(), np.int64) for p in batch.column(0))])
            held, place = np.unique(pairs, return_inverse=True)
            weights = np.concatenate([counts, np.ones(len(pairs) - len(counts), np.int64)])
            counts = np.zeros(len(held), np.int64)
            np.add.at(counts, place, weights)
            if len(held) > HELD:
                yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts)], ["pair", "n"])
                held, counts = held[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts)], ["pair", "n"])

    counts = (aligned.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
              .withColumn("a", F.shiftright("pair", 32)))
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    return counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def link_scores(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``row``, ``n_best`` and ``count_sum`` of each aligned document.

    ``n_best`` counts the links whose pair is a best one of its A id, and ``count_sum`` adds up
    the counts of all links.  Both arguments are read more than once, so they should be stored.
    Pairs that make up a 50,000th or more of all (document, pair) rows, at most 50,000 of them,
    are looked up where the documents lie; only the rare pairs are joined.
    """
    least = -(-(counts.agg(F.sum("n")).first()[0] or 0) // FREQUENT)
    columns = counts.where(F.col("n") >= least).orderBy("pair").select("pair", "n", "best").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast(
        [columns.column(name).to_numpy().astype(np.int64) for name in ("pair", "n", "best")])

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, ...]]:
        """Links of some documents: place of the document, pair, times, count (0 for rare pairs), best."""
        known, count, best = (np.append(column, 0) for column in shared.value)
        for batch in batches:
            parts, times = ([np.frombuffer(p.as_buffer(), np.int64) for p in batch.column(i)] for i in (1, 2))
            pairs, times = np.concatenate([NO_IDS, *parts]), np.concatenate([NO_IDS, *times])
            place = np.searchsorted(known[:-1], pairs)
            hit = known[place] == pairs
            hit &= place < len(known) - 1
            yield batch, np.repeat(np.arange(len(parts)), np.fromiter(map(len, parts), np.int64)), pairs, times, count[place] * hit, best[place] * hit

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, doc, _, times, count, best in looked_up(batches):
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], doc, times * best)
            np.add.at(sums[1], doc, times * count)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums[0]), pa.array(sums[1])],
                                             ["row", "n_best", "count_sum"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, doc, pairs, times, count, _ in looked_up(batches):
            left = np.flatnonzero(count == 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc[left])), pa.array(pairs[left]), pa.array(times[left])], ["row", "pair", "times"])

    links = aligned.select("row", "pairs", "times")
    joined = links.mapInArrow(rare, "row long, pair long, times long").join(counts, "pair").select(
        "row", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    return (links.mapInArrow(common, "row long, n_best long, count_sum long").unionByName(joined)
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
