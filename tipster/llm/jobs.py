"""The corpus operators on the tables of a data folder, with production parameters.

Each job takes (spark, data_dir) and reads whole tables ``<data_dir>/<table>.parquet``.
``TOKENIZER_DIR`` names the folder of the public vocabulary files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipster.llm import (alignment, contamination, fingerprints, languages, licenses, packing, page_text, personal_data,
                         quality, repeats, simhash_index, token_files, whitening)
from tipster.llm.tokens import vocabulary_text
from tipster.session import ensure_checkpoint_dir, work_dir

ACCEPTED = 0.3  # least quality score of a document to keep


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return vocabulary_text(os.path.join(os.environ["TOKENIZER_DIR"], name))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced copy, and how close close texts come.

    For every document whose id is divisible by 100, ``n_near`` counts the other documents
    with a fingerprint at most 6 bits away; for the rest it is null.
    """
    ensure_checkpoint_dir(spark)
    docs = _table(spark, data_dir, "documents")
    made = fingerprints.fingerprint_edits(docs).checkpoint()
    own = made.select("fp_high", "fp_low", "doc_id")
    near = fingerprints.near_counts(own.where("doc_id % 100 = 0"), own)
    asked = F.when(F.col("doc_id") % 100 == 0, F.col("n_within") - 1)
    return made.join(near, ["fp_high", "fp_low"], "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
        asked.alias("n_near"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash_index.near_duplicate_groups(_table(spark, data_dir, "documents"), width=4, radius=4)


def token_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every document's token ids to files, and reports place, length and checksum as read back."""
    path = f"{work_dir(spark, 'tokens')}/documents"
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, _vocabulary("byte_bpe_50k.json"), end_id=0)
    checksum = F.arrow_udf(token_files.ids_crc32, "long")("ids")
    return token_files.read_token_files(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens",
                                                            checksum.alias("ids_crc32"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score; documents that are held out took no part in the fit."""
    ensure_checkpoint_dir(spark)
    found = quality.with_statistics(_table(spark, data_dir, "documents"), "doc_id", "text").checkpoint()
    model = quality.fit(found, _table(spark, data_dir, "labels"))
    scored = found.select(F.col("id").alias("doc_id"), quality.held_out(F.col("id")).alias("held_out"),
                          quality.score_statistics(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", page_text.extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents are, or that stand in them."""
    return licenses.licensed_documents(_table(spark, data_dir, "documents"), licenses.known_licenses(spark))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 ids."""
    return packing.pack(_table(spark, data_dir, "documents"), _vocabulary("word_bpe_49k.json"), end_id=1, size=4096)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that stand elsewhere too."""
    kept = repeats.remove_repeats(_table(spark, data_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return contamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, and all spans as kind:start:end."""
    rows = _table(spark, data_dir, "documents").select("doc_id", personal_data.spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"].isin(*personal_data.BASE))
    return rows.select("doc_id", *map(count, personal_data.BASE),
                       F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language; documents that are held out took no part in the fit."""
    ensure_checkpoint_dir(spark)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))
    docs = _table(spark, data_dir, "documents")
    filters = languages.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), languages.identified(filters, docs, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common its links are in all documents."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        aligned = alignment.align_documents(_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"), file.read())
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    path = work_dir(spark, "aligned")
    aligned.withColumn("groups_sha256", digest).drop("groups").write.parquet(path)
    aligned = spark.read.parquet(path)
    scores = alignment.link_scores(aligned, alignment.pair_counts(aligned).checkpoint())
    return aligned.join(scores, "row").select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best",
                                              "count_sum", "groups_sha256")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's coordinates on the 16 leading components, at unit variance."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"), count=16)
