"""Quality checks of submitted models and holdout prediction files.

The checks are data: a fixed table of named rules per artifact kind.  All
users and files are checked in one pass: object counts come from the
listing, file checks from one aggregate over the files' lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Header names every prediction file must carry, in order, case and spaces exact.
REQUIRED_COLUMNS = ("OBS_DATE", "Ticker", "pred")
# Field texts that count as a missing value in a prediction file.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")
# Check names in report order.
CHECKS = ("column_count", "column_names", "model_count", "not_null", "prediction_count")

USER_PATTERN = r"^(artifacts|evaluation)/([^/]+)/"


def _one_dot(path) -> F.Column:
    name = F.element_at(F.split(path, "/"), -1)
    return (F.length(name) - F.length(F.replace(name, F.lit(".")))) == 1


def file_checks(lines: DataFrame) -> DataFrame:
    """Per (bucket, path): column_count, column_names and not_null outcomes."""
    text = F.regexp_replace("line", r"\r\z", "")
    fields = F.split(text, ",", -1)
    missing = F.exists(F.slice(F.concat(fields, F.array(F.lit(""), F.lit(""), F.lit(""))), 1, 3),
                       lambda f: f.isin(*MISSING_MARKERS))
    header = F.col("line_no") == 0
    return (lines.select("bucket", "path", "line_no",
                         F.when(header, F.size(fields) == 3).alias("count_ok"),
                         F.when(header, fields == F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]))
                         .alias("names_ok"),
                         (~header & missing).alias("has_missing"))
            .groupBy("bucket", "path")
            .agg(F.coalesce(F.max("count_ok"), F.lit(False)).alias("column_count"),
                 F.coalesce(F.max("names_ok"), F.lit(False)).alias("column_names"),
                 (~F.max("has_missing")).alias("not_null")))


def certify(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Per (challenge, user_id): counted models and prediction files, failed
    checks and whether the user is certified."""
    objs = (objects.where(F.col("path").rlike(USER_PATTERN))
            .select(F.col("bucket").alias("challenge"), "bucket", "path",
                    F.regexp_extract("path", USER_PATTERN, 1).alias("kind"),
                    F.regexp_extract("path", USER_PATTERN, 2).alias("user_id"))
            .dropDuplicates(["bucket", "path"])
            .withColumn("counted", _one_dot(F.col("path"))))
    pred_files = objs.where((F.col("kind") == "evaluation") & F.col("counted"))
    checked = (pred_files.join(file_checks(lines.join(pred_files.select("bucket", "path"),
                                                      ["bucket", "path"], "left_semi")),
                               ["bucket", "path"], "left")
               .groupBy("challenge", "user_id")
               .agg(*[F.bool_and(F.coalesce(F.col(c), F.lit(False))).alias(c)
                      for c in ("column_count", "column_names", "not_null")]))
    counts = (objs.groupBy("challenge", "user_id")
              .agg(F.count_if((F.col("kind") == "artifacts") & F.col("counted")).alias("n_models"),
                   F.count_if((F.col("kind") == "evaluation") & F.col("counted"))
                   .alias("n_prediction_files")))
    out = counts.join(checked, ["challenge", "user_id"], "left")
    ok = {
        "column_count": F.coalesce("column_count", F.lit(False)),
        "column_names": F.coalesce("column_names", F.lit(False)),
        "model_count": F.col("n_models") >= 1,
        "not_null": F.coalesce("not_null", F.lit(False)),
        "prediction_count": F.col("n_prediction_files") == 1,
    }
    failed = F.filter(F.array(*[F.when(~ok[c], F.lit(c)) for c in CHECKS]),
                      lambda x: x.isNotNull())
    return (out.select("challenge", "user_id", "n_models", "n_prediction_files",
                       failed.alias("failed"))
            .withColumn("certified", F.size("failed") == 0)
            .select("challenge", "user_id", "n_models", "n_prediction_files",
                    "certified", "failed"))


def quality_documents(certified: DataFrame) -> DataFrame:
    """One document per (challenge, user): an empty certificate for certified
    users, the failed model and prediction checks for the others."""
    return certified.select(
        F.when(F.col("certified"), "certificate").otherwise("issues").alias("kind"), "challenge", "user_id",
        F.when(~F.col("certified"), F.to_json(F.struct(
            F.filter("failed", lambda c: c.isin("model_count")).alias("process"),
            F.filter("failed", lambda c: ~c.isin("model_count")).alias("transform"))))
        .alias("body"))
