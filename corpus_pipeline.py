"""Raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; its result is written as
Parquet and read again as the next one's documents, so a failed run resumes at a stage.
All but the last return documents with the columns they came with, and every stage gives an
empty table for an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipster.llm import contamination, packing, personal_data, quality, simhash_index
from tipster.llm.jobs import ACCEPTED
from tipster.llm.tokens import vocabulary_text
from tipster.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that the quality classifier rejects; without labels all stay.

    A null text is judged as an empty one, and repeated rows each by themselves.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = quality.fit(quality.with_statistics(docs, "doc_id", "text"), labels)
    return docs.where(quality.score_text(model, F.col("text")) >= ACCEPTED)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With one document of each near-duplicate group, repeated rows and null or blank texts included."""
    return simhash_index.one_of_each_group(docs, width=4, radius=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that hold benchmark items; null texts hold none, and rows without an id stay."""
    return contamination.clean_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With personal data replaced by its kind, and ``n_chars`` (where there is one) counted anew; null texts stay null."""
    redacted = docs.withColumn("text", personal_data.redacted(F.col("text")))
    sizes = {c: F.length("text").cast(docs.schema[c].dataType) for c in docs.columns if c == "n_chars"}
    return redacted.withColumns(sizes)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' places in training sequences of 4096 ids; a null text is packed as an empty one."""
    vocabulary = vocabulary_text(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack(docs, vocabulary, end_id=1, size=4096)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", redact_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, from the documents table to packed sequences."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
