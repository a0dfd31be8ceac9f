"""The language of texts, by n-gram filters that hold all languages at once.

A table of bit rows serves as one Bloom filter per language: bit l of every row belongs to
language l, so the rows at an n-gram's places, combined by AND, are the mask of all languages
that contain it.  Counting each language's bit over a text's n-grams gives the share of the
text that it explains.  A language's known rate of false hits is taken off, and the largest
share decides.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
LENGTHS = (2, 3, 4)
LEAST_SHARE = 1 / 50_000
FILTER_BITS = 21
AT_ONCE = 1_000_000  # characters
STEP = np.uint64(0x9E3779B97F4A7C15)  # any odd numbers spread well
PLACES = tuple(map(np.uint64, (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)))


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the text and the hash of every n-gram.

    N-grams are taken from lower-case words; the gap before and after a word counts as a
    character, and no n-gram reaches over one.
    """
    plain = [unicodedata.normalize("NFC", text).lower() for text in texts]
    codes = np.frombuffer("".join(["\0", *(text + "\0" for text in plain)]).encode("utf-32-le"), np.uint32)
    of = np.repeat(np.arange(len(plain) + 1) - 1, [1, *(len(text) + 1 for text in plain)])
    letter = _letters()[codes]
    kept = np.flatnonzero(letter | np.append(True, letter[:-1]))  # of other characters, the first after a word
    of, gap = of[kept], ~letter[kept]
    codes = np.where(gap, np.uint64(0), codes[kept])
    hashes, whole = codes, np.ones(len(codes), bool)
    for n in range(2, max(LENGTHS) + 1):
        if n > 2:
            whole = whole[:-1] & ~gap[n - 2: len(gap) - 1]
        else:
            whole = whole[:-1] & ~(gap[:-1] & gap[1:])
        hashes = hashes[:-1] * STEP + codes[n - 1:]
        if n in LENGTHS:
            yield of[n - 1:][whole], hashes[whole] * STEP + np.uint64(n)


@dataclass(frozen=True)
class LanguageFilters:
    """``rows`` holds a byte row of language bits per place; ``false_rate`` is each language's rate of false hits."""

    languages: list[str]
    rows: np.ndarray
    false_rate: np.ndarray

    @classmethod
    def build(cls, languages: list[str], language: np.ndarray, gram: np.ndarray) -> LanguageFilters:
        """From the n-gram hashes that belong to each language (its number)."""
        rows = np.zeros((1 << FILTER_BITS, -(-max(len(languages), 1) // 8)), np.uint8)
        for spread in PLACES:
            np.bitwise_or.at(rows, (_place(gram, spread), language // 8), (1 << language % 8).astype(np.uint8))
        full = np.array([np.mean(rows[:, k // 8] >> (k % 8) & 1) for k in range(len(languages))])
        return cls(languages, rows, full ** len(PLACES))

    def masks(self, gram: np.ndarray) -> np.ndarray:
        """For each n-gram the bits of all languages that contain it."""
        first, *others = (self.rows[_place(gram, spread)] for spread in PLACES)
        for rows in others:
            first &= rows
        return first

    def shares(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The share of each text's n-grams that each language explains, and their number."""
        hits, total = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for of, gram in grams(texts):
            total += np.bincount(of, minlength=len(texts))
            masks = self.masks(gram)
            for k in range(len(self.languages)):
                hits[:, k] += np.bincount(of[(masks[:, k // 8] & (1 << k % 8)) != 0], minlength=len(texts))
        rate = hits / np.maximum(total, 1)[:, None]
        return (rate - self.false_rate) / (1 - self.false_rate), total

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Each text's language and the share of the text that it explains; equal shares go to the first language."""
        pieces = [(i, text[at: at + AT_ONCE]) for i, text in enumerate(texts) if text for at in range(0, len(text), AT_ONCE)]
        share, total = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        while pieces:
            size = np.cumsum([len(piece) for _, piece in pieces])
            end = max(1, int(np.searchsorted(size, AT_ONCE, "right")))
            place = np.array([i for i, _ in pieces[:end]])
            own, n = self.shares([piece for _, piece in pieces[:end]])
            np.add.at(share, place, own * n[:, None])
            np.add.at(total, place, n)
            pieces = pieces[end:]
        if not self.languages:
            return [UNKNOWN] * len(texts), total * 0
        best = share.argmax(1)
        score = np.clip(share[np.arange(len(texts)), best] / np.maximum(total, 1), 0, 1)
        return [self.languages[k] if n else UNKNOWN for k, n in zip(best, total)], score


def _place(gram: np.ndarray, spread: np.uint64) -> np.ndarray:
    return ((gram ^ (gram >> np.uint64(32))) * spread >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def fit(docs: DataFrame, id_column: str = "doc_id", text: str = "text", language: str = "lang",
        sample: int = 5_000) -> LanguageFilters:
    """Filters of the languages of labelled documents.

    About ``sample`` documents of each language are read, chosen by a hash of their id, and each
    of them whole.  A language contains the n-grams that make up at least a 50,000th of its
    n-grams of that length, so its filter is bounded.  Rows without a text or language are
    passed over.  Languages are in order of their number of documents.
    """
    known = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.col(language).cast("string").alias("lang")).dropna(subset=["text", "lang"])
    counted = known.groupBy("lang").count().collect()  # one row a language
    sizes = {row["lang"]: row["count"] for row in sorted(counted, key=lambda row: (-row["count"], row["lang"]))}
    if not sizes:
        return LanguageFilters.build([], np.zeros(0, np.int64), np.zeros(0, np.uint64))
    languages = list(sizes)
    number = {name: k for k, name in enumerate(languages)}
    rate = F.create_map(*(F.lit(x) for name in languages for x in (name, min(1.0, sample / sizes[name]))))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < rate[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, names, at = batch.column(0).to_pylist(), batch.column(1).to_pylist(), 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and (size == 0 or size + len(texts[end]) <= AT_ONCE):
                    size += len(texts[end])
                    end += 1
                own = np.array([number[name] for name in names[at:end]])
                for n, (of, gram) in zip(LENGTHS, grams(texts[at:end])):
                    order = np.lexsort((gram, own[of]))
                    key = np.stack([own[of][order].astype(np.uint64), gram[order]])
                    first = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(0))[: key.shape[1]])
                    times = np.diff(np.append(first, key.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(first), n, np.int32)), pa.array(key[0, first].astype(np.int32)),
                         pa.array(key[1, first].view(np.int64)), pa.array(times)], ["length", "language", "gram", "times"])
                at = end

    counts = (chosen.select("text", "lang").mapInArrow(count, "length int, language int, gram long, times long")
              .groupBy("length", "language", "gram").agg(F.sum("times").alias("times")).checkpoint())
    totals = counts.groupBy("length", "language").agg((F.sum("times") * LEAST_SHARE).alias("least"))
    common = counts.join(F.broadcast(totals), ["length", "language"]).where("times >= least").select("language", "gram").toArrow()
    return LanguageFilters.build(languages, common.column("language").to_numpy().astype(np.int64),
                                 common.column("gram").to_numpy().view(np.uint64))


def identified(filters: LanguageFilters, docs: DataFrame, text: Column) -> Column:
    """``language`` and ``score`` (0 to 1) of a text as a struct; ``und`` and 0 for null and texts without letters."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def column(texts: pa.Array) -> pa.Array:
        names, scores = shared.value.identify(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    return F.arrow_udf(column, "language string, score double")(text)
