"""The corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import pathlib
import random
import re
import textwrap
import time
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tipster.llm import (contamination, fingerprints, licenses, packing, personal_data, quality, repeats, simhash_index,
                         token_files)
from tipster.llm.tokens import TokenIds, vocabulary_text

SCHEMA = "doc_id long, text string, place string, seat int"  # with names that the operators use themselves
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(2, 7))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, shared passages, repeated rows, nulls, blanks and one very long text."""
    long, passage = prose(20_000), prose(60)
    texts = [prose(RANDOM.randint(1, 300)) for _ in range(60)] + [long, long + " end", None, "", " \n\t ", "one", "Zwölf Äpfel"]
    texts += [f"{prose(20)} {passage} {prose(30)}" for _ in range(5)] + [f"{passage} {passage}"] + [texts[3]] * 12
    texts += [long] + [f"{prose(200)} {passage}"] * 2
    found = [(7 * i, text, "x", i) for i, text in enumerate(texts)]
    return found + [found[4], (None, "no id here", None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def key(doc_id):
    return (doc_id is None, doc_id or 0)


def test_edited_fingerprints(docs, rows, empty):
    found = fingerprints.fingerprint_edits(docs).collect()
    ordered = sorted(((i, t or "") for i, t, *_ in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    wanted = Counter()
    for n, (doc_id, text) in enumerate(ordered):
        after, half = ordered[(n + 1) % len(ordered)][1], len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        wanted[doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == wanted
    by_text = {}
    for r in found:
        if r.doc_id is not None:
            by_text.setdefault(dict((i, t or "") for i, t, *_ in rows)[r.doc_id], set()).add(r.fingerprint)
    assert all(len(prints) == 1 for prints in by_text.values())
    unlike = [r for r in found if r.doc_id in range(0, 7 * 59, 7)]  # random texts, each followed by another
    assert sum(r.near_edited for r in unlike) > 3 * sum(r.near_next for r in unlike)
    assert fingerprints.fingerprint_edits(empty).collect() == []


def test_block_tables_find_every_near_fingerprint(spark):
    bits = random.Random(3)
    codes = [bits.getrandbits(128) for _ in range(40)]
    codes += [c ^ sum(1 << b for b in bits.sample(range(128), k)) for c in codes for k in (1, 5, 6, 7)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    frame = spark.createDataFrame([(signed(c >> 64), signed(c % (1 << 64))) for c in codes], "fp_high long, fp_low long")
    found = fingerprints.near_fingerprints(frame, frame, 6).collect()
    pairs = [(r.query_high, r.query_low, r.match_high, r.match_low) for r in found]
    wanted = {(signed(a >> 64), signed(a % (1 << 64)), signed(b >> 64), signed(b % (1 << 64)))
              for a in codes for b in codes if (a ^ b).bit_count() <= 6}
    assert len(pairs) == len(set(pairs)) and set(pairs) == wanted


def plain_simhash(text: str | None, width: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i: i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(docs, rows, empty):
    found = simhash_index.near_duplicate_groups(docs).collect()
    codes = [(i, plain_simhash(t, 4)) for i, t, *_ in rows]
    group = list(range(len(codes)))
    for a in range(len(codes)):
        for b in range(a):
            if (codes[a][1] ^ codes[b][1]).bit_count() <= 4:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((codes[k][0] for k in range(len(codes)) if group[k] == g), key=key) for g in group}
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == Counter(
        (i, f"{c:016x}", least[g]) for (i, c), g in zip(codes, group))
    kept = simhash_index.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=key) == sorted(least.values(), key=key)
    assert simhash_index.near_duplicate_groups(empty).collect() == []


def test_unrelated_groups_that_share_an_id_or_have_none_each_keep_one(spark):
    texts = [prose(150) for _ in range(6)]
    ids = [None, None, None, 1, 1, 2]
    rows = [(i, text, "x", n) for n, (i, text) in enumerate(zip(ids, texts))]
    kept = simhash_index.one_of_each_group(spark.createDataFrame(rows + rows[:1] + rows[3:4], SCHEMA)).collect()
    assert sorted(r.text for r in kept) == sorted(texts)


def test_dense_runs_are_linked_across_pages(spark, monkeypatch):
    """One run of equal leading bits over many pages, in groups that only chains of small steps connect."""
    monkeypatch.setattr(simhash_index, "PAGE", 64)
    bits = random.Random(8)
    codes = {0}
    while len(codes) < 700:
        codes.add(bits.choice(sorted(codes)) ^ sum(1 << b for b in bits.sample(range(30), bits.choice([2, 4, 5, 9]))))
    codes = np.array(sorted(codes), np.int64)
    frame = spark.createDataFrame([(int(c), int(c)) for c in codes], "fp long, id long")
    found = {r.fp: r.component_id for r in simhash_index.fingerprint_components(frame, 4).collect()}
    near, label = np.bitwise_count(codes[:, None] ^ codes[None]) <= 4, codes.copy()
    while not np.array_equal(label, new := np.where(near, label[None], 1 << 40).min(1)):
        label = new
    assert found == dict(zip(codes.tolist(), label.tolist()))


def test_token_words_round_trip():
    numbers = np.random.default_rng(2)
    documents = [numbers.integers(0, most, n, dtype=np.uint64) * numbers.integers(0, 2, n, dtype=np.uint64)
                 for n in (0, 1, 239, 1023, 1024, 1025, 4000) for most in (1, 2, 900, 50_000, 2**32, 2**63)]
    sizes = list(map(len, documents))
    coded = token_files.encode(documents)
    assert all(map(np.array_equal, token_files.decode(coded, sizes), documents))
    for ids, together in zip(documents, coded):  # a document's words do not depend on its neighbours
        alone = token_files.encode([ids])
        assert all(map(np.array_equal, alone[0], together))
        assert np.array_equal(token_files.decode(alone, [len(ids)])[0], ids)
    assert token_files.encode([]) == token_files.decode([], []) == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    from tokenizers import Tokenizer

    vocabulary = vocabulary_text(os.path.join(os.environ["TOKENIZER_DIR"], name))
    whole = Tokenizer.from_str(vocabulary)
    whole.encode_special_tokens = True
    parts = [" ", "  ", "\n", "\t", " \n", "\x85", "\xa0", " ", "\x1c", "a", "B's", "'s", "é", "́", "12", "!!",
             "<|endoftext|>", "\U0001f600", "​", "\x00", "ß", "Σ", "İ", "ł", "ж", "²", "Bar", ",", ".\n"]
    texts = ["".join(RANDOM.choices(parts, k=RANDOM.randint(0, 12))) for _ in range(5000)]
    for text, ids in zip(texts, TokenIds(vocabulary).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_words_of_byte_level_vocabularies_are_only_merged():
    tokens = TokenIds(vocabulary_text(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    whole, others = tokens.tokenizer, []
    tokens.tokenizer = SimpleNamespace(model=whole.model, encode_batch_fast=lambda pieces, **options: (
        others.extend(pieces) or whole.encode_batch_fast(pieces, **options)))
    text = "Zwölf große Äpfel, à 12 cents"
    assert np.frombuffer(next(tokens.encode([text])), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert others and not any(piece.strip().isalpha() for piece in others)


def test_ids_are_packed_about_as_fast_as_unpacked():
    documents = [np.random.RandomState(n).zipf(1.3, 1300).astype(np.uint64) % 50_000 for n in range(256)]
    sizes = [1300] * 256

    def seconds(work) -> float:
        start = time.process_time()
        work()
        return time.process_time() - start

    coded = token_files.encode(documents)
    unpacking = min(seconds(lambda: token_files.decode(coded, sizes)) for _ in range(5))
    assert min(seconds(lambda: token_files.encode(documents)) for _ in range(5)) < 8 * unpacking


def test_token_files(spark, docs, rows, empty, tmp_path):
    vocabulary = vocabulary_text(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    token_files.write_token_files(docs, f"{tmp_path}/all", vocabulary)
    found = sorted(token_files.read_token_files(spark, f"{tmp_path}/all").collect(), key=lambda r: r.start)
    ids = TokenIds(vocabulary).encode(t for _, t, *_ in rows)
    assert Counter((r.id, r.ids) for r in found) == Counter((i, b + bytes(4)) for (i, *_), b in zip(rows, ids))
    assert [r.id for r in found] == sorted((i for i, *_ in rows), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:n]) for n in range(len(found))]
    token_files.write_token_files(empty, f"{tmp_path}/none", vocabulary)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").collect() == []


def test_packing(docs, rows, empty):
    vocabulary = vocabulary_text(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = packing.pack(docs, vocabulary, end_id=1, size=512).collect()
    wanted = Counter()
    for (doc_id, *_), ids in zip(rows, TokenIds(vocabulary).encode(t for _, t, *_ in rows)):
        ids += (1).to_bytes(4, "little")
        for n, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at: at + 2048]
            wanted[doc_id, n, at // 4, len(part) // 4, zlib.crc32(part)] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == wanted
    filled = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 512 and len(filled) <= 1.03 * sum(filled.values()) / 512 + 1
    assert packing.pack(empty, vocabulary).collect() == []


@pytest.mark.parametrize("at_once", [50, 500_000])
def test_repeated_passages(docs, rows, empty, monkeypatch, at_once):
    monkeypatch.setattr(repeats, "AT_ONCE", at_once)
    texts = [repeats.words_of(t) for _, t, *_ in rows]
    windows = Counter(tuple(w[i: i + 35]) for w in texts for i in range(len(w) - 34))
    wanted = Counter()
    for (doc_id, *_), words in zip(rows, texts):
        gone = set()
        for i in range(len(words) - 34):
            if windows[tuple(words[i: i + 35])] > 1:
                gone.update(range(i, i + 35))
        wanted[doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()] += 1
    found = repeats.remove_repeats(docs, 35).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found) == wanted
    assert repeats.remove_repeats(empty).collect() == []


def test_contamination(spark, docs, rows, empty):
    items = [(n, " ".join((t or "").split()[4: 4 + size])) for n, (size, (_, t, *_)) in enumerate(
        zip([3, 5, 12, 40, 80] * 12, rows))] + [(900, None), (901, ""), (None, "a b c d e f")]
    for n in range(0, 50, 3):  # a word replaced: some keep four fifths of their shingles, some do not
        words = items[n][1].split()
        items[n] = (n, " ".join("zz" if k == len(words) // 2 else w for k, w in enumerate(words)))

    def shingles(texts, widths=(5,)) -> set:
        words = [re.findall(r"[^\W_]+", (t or "").lower()) for t in texts]
        return {tuple(w[i: i + width]) for w in words if w for width in widths for i in range(max(1, len(w) - width + 1))}
    held = {i: shingles([t for j, t, *_ in rows if j == i], range(1, 6)) for i, *_ in rows if i is not None}
    wanted = {(i, n) for i, own in held.items() for n, t in items if n is not None and (s := shingles([t]))
              and len(own & s) >= 0.8 * len(s)}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.contaminated(docs, benchmark).collect()
    assert len(found) == len(wanted) > 20 and {(r.doc_id, r.item_id) for r in found} == wanted
    clean = contamination.clean_documents(docs, benchmark)
    assert clean.columns == docs.columns
    assert Counter(r.doc_id for r in clean.collect()) == Counter(i for i, *_ in rows if i not in {i for i, _ in wanted})
    assert contamination.contaminated(empty, benchmark).collect() == []
    assert contamination.contaminated(docs, benchmark.limit(0)).collect() == []


def test_personal_data():
    """The addresses and numbers are made up; the account and card numbers are public examples."""
    text = ("Write to ann.lee+x@mail.example.com or call +44 (20) 7946-0018. Card 4111 1111 1111 1111, not 4111 1111 1111 1112. "
            "Host 10.0.0.255, not 10.0.0.256. IBAN GB82 WEST 1234 5698 7654 32, not GB82 WEST 1234 5698 7654 33. "
            "SSN 078-05-1120.")
    assert [(s.kind, text[s.start: s.end]) for s in personal_data.find_spans(text)] == [
        ("email", "ann.lee+x@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+44 (20) 7946-0018"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "078-05-1120")]
    assert personal_data.find_spans("part 078-05-1120") == []
    assert personal_data.redact_text("mail a@b.example now") == "mail <EMAIL> now"
    assert personal_data.find_spans(None) == [] and personal_data.redact_text(None) is None
    assert [s.kind for s in personal_data.find_spans("0" * 5000 + ".0.0.1")] == ["ip"]
    assert personal_data.find_spans("9" * 200_000 + "@" * 1000 + "a" * 200_000) == []


def test_licenses(spark, empty):
    mit = licenses.NOTICES["MIT"][-1]
    rows = [(1, "Copyright (c) 2020 Someone\n" + mit.upper().replace(",", ""), None, 1), (2, f"Intro.\n\n{mit}\n\nMore.", None, 1),
            (3, "text\nreleased under the MIT Licence\nmore", None, 1), (4, "No licence here.", None, 1), (5, None, None, 1)]
    found = licenses.licensed_documents(spark.createDataFrame(rows, SCHEMA), licenses.known_licenses(spark)).collect()
    assert {(r.doc_id, r.license, r.whole_text) for r in found} == {(1, "MIT", True), (2, "MIT", False), (3, "MIT", False)}
    assert licenses.licensed_documents(empty, licenses.known_licenses(spark)).collect() == []


def test_full_license_texts(spark):
    folder = pathlib.Path(licenses.__file__).parent / "license_texts"
    texts = {p.stem: p.read_text() for p in sorted(folder.iterdir())}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-3.0", "MIT", "MPL-2.0",
            "Unlicense"} <= set(texts)
    forms = {"whole": lambda t: t, "inside": lambda t: f"Read this.\n\n{t}\n\nThank you.",
             "wrapped": lambda t: "\n\n".join(textwrap.fill(p, 47, break_on_hyphens=False, break_long_words=False)
                                             for p in re.split(r"\n\s*\n", t)),
             "untitled": lambda t: "Copyright 2020 Someone\n\n" + re.split(r"\n\s*\n", t.strip(), maxsplit=1)[1],
             "terms": lambda t: t.split("END OF TERMS")[0]}
    rows = [(f"{name}_{form}", made(text)) for name, text in texts.items() for form, made in forms.items()
            if form != "wrapped" or "opyright (" not in text]  # a copyright line must stay one
    found = licenses.licensed_documents(spark.createDataFrame(rows, "doc_id string, text string"), licenses.known_licenses(spark))
    whole = {(r.doc_id, r.license): r.whole_text for r in found.collect()}
    assert {key: whole.get((key, key.split("_")[0])) for key, _ in rows} == {key: not key.endswith("inside") for key, _ in rows}


def test_quality_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    found = quality.with_statistics(docs, "doc_id", "text").persist()
    model = quality.fit(found, labels)
    kept = found.where(quality.held_out(F.col("id"))).select("id", quality.score_statistics(model).alias("score"))
    tested = kept.join(labels, F.col("id") == F.col("doc_id")).collect()
    right = np.mean([(r.score >= 0.3) == (r.quality == 1) for r in tested])
    assert len(tested) > 500 and right > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("word " * 200_000,)], "text string")
    assert all(0 <= r.s <= 1 for r in odd.select(quality.score_text(model, F.col("text")).alias("s")).collect())
