"""Document quality by a regularised quadratic discriminant.

Each class is a normal distribution over transformed statistics of the text.  Class
covariances are shrunk towards the pooled one and its diagonal, so that a rare class still
gets a sound one.  A score is the probability of label 1, from the difference of the two
log densities, each a Mahalanobis distance by a cached Cholesky factor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = ["chars", "words", "word_length", "upper", "digits", "marks", "symbols", "bars", "other_bytes",
              "distinct_words", "distinct_lines", "entropy"]
COLUMNS = [f"s{k}" for k in range(len(STATISTICS))]
MARKS, SYMBOLS = b".,;:!?'\"()-", b"#$%&*+/<=>@[\\]^_`{}~"
TO_POOLED, TO_DIAGONAL = 0.1, 0.05
SMALLEST = 1e-6


def statistics(text: str | None) -> list[float]:
    """Transformed statistics: logs of sizes, angles of shares.  Null counts as empty."""
    text = text or ""
    raw = text.encode()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = text.split(), text.split("\n")
    size, n = max(len(raw), 1), max(len(words), 1)
    seen = counts[counts > 0] / size
    shares = [counts[65:91].sum() / size, counts[48:58].sum() / size, counts[list(MARKS)].sum() / size,
              counts[list(SYMBOLS)].sum() / size, counts[ord("|")] / size, counts[128:].sum() / size]
    upper, digits, marks, symbols, bars, other = np.arcsin(np.sqrt(shares)).tolist()
    # Longer texts repeat more words; Herdan's ratio of logs allows for that.
    distinct, distinct_lines = (np.log1p(len(set(x))) / np.log1p(max(len(x), 1)) for x in (words, lines))
    return [np.log1p(len(text)), np.log1p(len(words)), np.log1p(sum(map(len, words)) / n), upper, digits, marks, symbols,
            bars, other, distinct, distinct_lines, -float((seen * np.log(seen)).sum())]


@dataclass(frozen=True)
class Discriminant:
    """Class priors, means, inverse Cholesky factors and their log determinants; index 0 and 1 are the labels."""

    log_prior: np.ndarray
    mean: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        log_density = [p + d - ((rows - m) @ w.T).__pow__(2).sum(1) / 2
                       for p, m, w, d in zip(self.log_prior, self.mean, self.whiten, self.log_det)]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))


def discriminant(counts: np.ndarray, means: np.ndarray, covariances: np.ndarray) -> Discriminant:
    """The classifier from each class's row count, mean and covariance; a class without rows takes the other's.

    Without any rows every score is one half.
    """
    total = counts.sum()
    share = counts / max(total, 1)
    pooled = np.tensordot(share, covariances, 1)
    means = np.where(counts[:, None] > 0, means, np.tensordot(share, means, 1))
    spread = np.diag(np.diag(pooled) + SMALLEST)
    whiten, log_det = [], []
    for own, n in zip(covariances, counts):
        far = max(TO_POOLED, len(pooled) / (n + len(pooled)))  # a class of few rows leans on the pooled covariance
        shrunk = (1 - TO_DIAGONAL) * ((1 - far) * own + far * pooled) + TO_DIAGONAL * spread
        factor = np.linalg.cholesky(shrunk)
        whiten.append(np.linalg.inv(factor))
        log_det.append(-np.log(np.diag(factor)).sum())
    return Discriminant(np.log((counts + 1) / (total + 2)), means, np.array(whiten), np.array(log_det))


def with_statistics(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """``id`` and the columns ``s0``, ``s1``, ... of each document's statistics."""
    column = F.arrow_udf(lambda texts: pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64())), "array<double>")
    rows = docs.select(F.col(id_column).alias("id"), column(F.col(text)).alias("s"))
    return rows.select("id", *(F.col("s")[k].alias(c) for k, c in enumerate(COLUMNS)))


def held_out(id_column: Column) -> Column:
    """Whether a document is kept for testing: one in five, by the crc32 of its id; null ids are."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fit(statistics_of: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id") -> Discriminant:
    """Learns from every labelled document that is not held out.

    Spark sums the moments of each class; the driver gets two rows.  Labels other than 0
    and 1, and labels of unknown documents, are ignored.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    rows = statistics_of.where(~held_out(F.col("id"))).join(known.distinct(), "id")
    pairs = [(i, j) for i in range(len(COLUMNS)) for j in range(i + 1)]
    moments = {r["label"]: r for r in rows.groupBy("label").agg(
        F.count("*").alias("n"), F.array(*map(F.avg, COLUMNS)).alias("mean"),
        F.array(*(F.covar_pop(COLUMNS[i], COLUMNS[j]) for i, j in pairs)).alias("cov")).collect()}
    size = len(COLUMNS)
    counts, means, covariances = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for c, found in moments.items():
        counts[c], means[c] = found["n"], found["mean"]
        for (i, j), value in zip(pairs, found["cov"]):
            covariances[c, i, j] = covariances[c, j, i] = value
    return discriminant(counts, means, covariances)


def score_statistics(model: Discriminant) -> Column:
    """The score from the columns of ``with_statistics``."""
    return F.arrow_udf(lambda *s: pa.array(model.score(np.stack([c.to_numpy(zero_copy_only=False) for c in s], axis=1))),
                       "double")(*COLUMNS)


def score_text(model: Discriminant, text: Column) -> Column:
    """The score of each text; null counts as empty."""
    def column(texts: pa.Array) -> pa.Array:
        rows = np.array([statistics(t.as_py()) for t in texts]).reshape(-1, len(STATISTICS))
        return pa.array(model.score(rows))
    return F.arrow_udf(column, "double")(text)
