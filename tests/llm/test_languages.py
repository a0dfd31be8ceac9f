"""Language identification on held-out documents and on odd texts made up for the tests."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from tipster.llm import jobs, languages


@pytest.fixture(scope="module")
def filters(spark, data_root):
    return languages.fit(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))


def test_held_out_documents(spark, data_root):
    found = jobs.document_languages(spark, f"{data_root}/sf0.01").collect()
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang").collect()}
    assert len(found) == len(known) and all(0 <= r.score <= 1 for r in found)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    tested = [r.lang_pred == known[r.doc_id] for r in found if r.held_out and known[r.doc_id]]
    assert len(tested) > 100 and np.mean(tested) > 0.97


def test_filters_hold_every_ngram_they_were_given():
    choose = np.random.default_rng(2)
    names = [f"l{k}" for k in range(19)]  # more than two bytes of languages
    language, gram = choose.integers(0, 19, 30_000), choose.integers(0, 2**63, 30_000).astype(np.uint64)
    built = languages.LanguageFilters.build(names, language, gram)
    hit = lambda masks, k: masks[np.arange(len(masks)), k // 8] >> (k % 8) & 1
    assert hit(built.masks(gram), language).all()
    assert hit(built.masks(gram), (language + 1) % 19).mean() < 0.01


def test_odd_texts(spark, filters, data_root):
    usual = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang = 'de' and length(text) > 500").first().text
    texts = [None, "", " \n", "123 $%&", "漢字", usual, usual.upper(), usual * 500, "x"]
    docs = spark.createDataFrame([(text, n, "") for n, text in enumerate(texts)], "text string, score int, language string")
    rows = docs.select("score", languages.identified(filters, docs, docs.text).alias("found")).orderBy("score").collect()
    assert [r.found.language for r in rows[:4]] == ["und"] * 4 and [r.found.score for r in rows[:4]] == [0] * 4
    assert [r.found.language for r in rows[5:8]] == ["de"] * 3 and rows[4].found.language in filters.languages
    assert all(0 <= r.found.score <= 1 for r in rows)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    learned = languages.fit(docs)
    assert learned.languages == [] and learned.identify(["some words", None])[0] == ["und", "und"]
