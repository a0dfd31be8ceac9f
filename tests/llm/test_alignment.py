"""Token alignment against brute force, on texts made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest

from tipster.llm import jobs
from tipster.llm.alignment import TokenAligner, align_documents, link_scores, pair_counts
from tipster.llm.tokens import vocabulary_text

PARTS = ["a", "b", " ", "  ", "\n", "\t", "é", "ﬁ", "Ａ", "\N{LOWER ONE EIGHTH BLOCK}", "=", "'s", "1", "23", ".", "</s>",
         "<|endoftext|>", "\x1c", "\x85", "　", "漢字", "👩", "\0", "ll", "the", " the", " word"]


@pytest.fixture(scope="module")
def vocabularies() -> tuple[str, bytes]:
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        return vocabulary_text(f"{folder}/byte_bpe_50k.json"), file.read()


def plain_alignment(aligner: TokenAligner, text: str | None) -> tuple[int, int, int, str, Counter]:
    """The whole text encoded in one go and cut at every offset where both sides end."""
    nothing = (0, 0, 0, "", Counter())
    if not text:
        return nothing
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    bytes_a, bytes_b = [aligner.bytes_a[i] for i in a], [aligner.bytes_b[i] for i in b]
    if not b"".join(bytes_a) == f" {text}".encode() == b"".join(bytes_b):
        return nothing
    ends_a, ends_b = [list(accumulate(map(len, tokens))) for tokens in (bytes_a, bytes_b)]
    groups, links, start = [], Counter(), 0
    for end in sorted(set(ends_a) & set(ends_b)):
        one, two = [[i for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((a, ends_a), (b, ends_b))]
        groups.append(f"{','.join(map(str, one))}|{','.join(map(str, two))}")
        links.update((x, y) for x in one for y in two)
        start = end
    return len(a), len(b), len(groups), ";".join(groups), links


def links_of(found) -> Counter:
    pairs, times = np.frombuffer(found.pairs, np.int64), np.frombuffer(found.times, np.int64)
    return Counter({(int(p) >> 32, int(p) & 0xFFFFFFFF): int(n) for p, n in zip(pairs, times)})


def test_pieces_align_like_whole_texts(vocabularies):
    aligner, choose = TokenAligner.of(*vocabularies), random.Random(3)
    texts = ["".join(choose.choices(PARTS, k=choose.randint(0, 12))) for _ in range(4000)] + [None, "word " * 5000, "=" * 3000]
    found = [one for some in aligner.align(texts) for one in some]
    assert len(found) == len(texts)
    for text, own in zip(texts, found):
        n_a, n_b, n_groups, groups, links = plain_alignment(aligner, text)
        assert (own.n_a, own.n_b, own.n_groups, own.groups, own.n_links) == (n_a, n_b, n_groups, groups, links.total()), text
        assert links_of(own) == links


@pytest.mark.parametrize("frequent", [1, 50_000])
def test_counts_over_all_documents(spark, vocabularies, tmp_path, monkeypatch, frequent):
    monkeypatch.setattr("tipster.llm.alignment.FREQUENT", frequent)
    choose = random.Random(4)
    texts = ["".join(choose.choices(PARTS, k=20)) for _ in range(150)] + ["the common words, again"] * 40 + [None, "", " "]
    rows = [(n, text, n, "x") for n, text in enumerate(texts)] + [(None, "without an id", 0, "x"), (3, texts[3], 3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long, pairs string").repartition(4)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    aligner = TokenAligner.of(*vocabularies)
    plain = [(i, text, *plain_alignment(aligner, text)) for i, text, *_ in rows]
    counts = Counter(link for *_, links in plain for link in links)
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    wanted = Counter()
    for i, _, n_a, n_b, n_groups, groups, links in plain:
        best = sum(n for link, n in links.items() if counts[link] == highest[link[0]])
        wanted[i, n_a, n_b, n_groups, links.total(), best, sum(counts[link] * n for link, n in links.items()),
               sha256(groups.encode()).hexdigest() if n_a else ""] += 1
    assert Counter(map(tuple, jobs.token_alignment(spark, str(tmp_path)).collect())) == wanted


def test_no_documents(spark, vocabularies):
    none = align_documents(spark.createDataFrame([], "doc_id long, text string"), *vocabularies).checkpoint()
    assert none.collect() == [] and link_scores(none, pair_counts(none).checkpoint()).collect() == []
