"""The corpus pipeline's stages on odd rows made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long, _found string, id int, fp long"  # with names that the stages use themselves


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory) -> str:
    """Real labels and benchmark items beside made-up documents."""
    path = str(tmp_path_factory.mktemp("corpus"))
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{data_root}/sf0.01/{table}.parquet").write.parquet(f"{path}/{table}.parquet")
    return path


@pytest.fixture(scope="module")
def rows(spark, data_root) -> list[tuple]:
    real = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("length(text) > 300").orderBy("doc_id").limit(60).collect()
    item = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet").first().text
    found = [(r.doc_id, r.text, r.n_chars, "x", 1, 1) for r in real]
    text = real[0].text
    return found + [found[3], found[3], (10_001, text, len(text), None, None, None), (None, text + " more", 5, "x", 1, 1),
                    (10_002, None, None, None, None, None), (10_003, "", 0, "x", 1, 1), (None, None, None, None, None, None),
                    (10_004, f"{text} {item} {text}", 0, "x", 1, 1), (10_005, text * 200 + " write to ann@example.org", 0, "x", 1, 1)]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_on_odd_rows(spark, folder, rows, name, stage):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = stage(spark, docs, folder)
    none = stage(spark, docs.limit(0), folder)
    assert none.collect() == [] and none.columns == found.columns
    if name == "sequence packing":
        assert {r.doc_id for r in found.select("doc_id").collect()} == {r[0] for r in rows}
        return
    kept = found.collect()
    assert found.columns == docs.columns and 0 < len(kept) <= len(rows)
    texts = [r.text for r in kept]
    if name == "near-duplicate removal":
        assert sum(text == rows[3][1] for text in texts) == 1 and sum(text in (None, "") for text in texts) == 1
    elif name == "benchmark decontamination":
        assert 10_004 not in {r.doc_id for r in kept} and sum(r.doc_id is None for r in kept) == 2
    elif name == "personal data":
        assert len(kept) == len(rows) and not any("ann@example.org" in (text or "") for text in texts)
        assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in kept)
        assert stage(spark, docs.drop("n_chars"), folder).count() == len(rows)


def test_whole_run(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()
    used = {}
    for row in packed:
        used.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
