"""Submitted prediction files: path layout, line parsing and acceptance rules.

A prediction file is an object of a challenge bucket at
``evaluation/<user>/<name>.csv`` (the holdout stage) or
``inference/<yyyy-mm-dd>/predictions/<user>/<name>.csv`` (a live round).
Its text arrives as one row per line in ``submission_lines``.

All files are judged in one pass.  Lines are aggregated per (file, dated
key), which spreads even a very large file over many tasks; the per-file
verdicts then come from a partially aggregated second step (one row per
file per partition).  Accepted rows are the per-key rows of accepted files,
joined to the verdict table, which adaptive execution broadcasts when its
measured size is small and otherwise joins with skew splitting.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Header every prediction file must carry, field by field.
EXPECTED_HEADER = ("OBS_DATE", "Ticker", "pred")
# Prediction texts read as a missing value, compared in lower case.
NULL_PRED_MARKERS = ("", "nan", "na", "null")
# A decimal number with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
HOLDOUT_PATTERN = r"^evaluation/([^/]+)/[^/]+\.csv\z"
LIVE_PATTERN = r"^inference/([0-9]{4}-[0-9]{2}-[0-9]{2})/predictions/([^/]+)/[^/]+\.csv\z"
# Rejection reasons in the order they are tested.
REASONS = ("empty", "header", "shape", "date", "pred", "duplicate_key")

# Lines whose keys one task adds up.
LINES_PER_TASK = 250_000

FOLDER = ["challenge", "stage", "round_date", "user_id"]
FILE = ["bucket", "path"]


def valid_date(text: Column) -> Column:
    """The date of a ``yyyy-mm-dd`` text, or null when it is not one
    (a well-formed text naming no calendar day, such as 2023-02-30, is null)."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def valid_time(text: Column) -> Column:
    """The time of a ``yyyy-mm-dd hh:mm:ss`` text, or null when it is not one."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


@dataclass(frozen=True)
class Layout:
    """The fields of a prediction file: a date or time, perhaps a ticker, and the prediction."""
    header: tuple[str, ...]
    moment: Callable[[Column], Column]


WEEKLY = Layout(EXPECTED_HEADER, valid_date)
HOURLY = Layout(("Ref_DateTime", "pred"), valid_time)


def with_file_location(df: DataFrame, bucket: str = "bucket", path: str = "path") -> DataFrame:
    """Add challenge, stage, round_date and user_id parsed from an object path.

    Rows whose path is not a prediction file get a null stage.
    """
    p = F.col(path)
    live_date = valid_date(F.regexp_extract(p, LIVE_PATTERN, 1))
    is_holdout = p.rlike(HOLDOUT_PATTERN)
    is_live = p.rlike(LIVE_PATTERN) & live_date.isNotNull()
    return (df
            .withColumn("challenge", F.col(bucket))
            .withColumn("stage", F.when(is_holdout, F.lit("holdout"))
                        .when(is_live, F.lit("live")))
            .withColumn("round_date", F.when(is_live, live_date))
            .withColumn("user_id", F.when(is_holdout, F.regexp_extract(p, HOLDOUT_PATTERN, 1))
                        .when(is_live, F.regexp_extract(p, LIVE_PATTERN, 2))))


def prediction_files(df: DataFrame) -> DataFrame:
    """Rows of ``df`` (with bucket and path) that are prediction files, located."""
    return with_file_location(df).where(F.col("stage").isNotNull())


def prepare_fields(line: Column) -> Column:
    """Split a line into fields after dropping one trailing carriage return
    and the enclosing double quotes of each field.

    The common clean line takes a plain split; only lines holding a quote
    pay for the per-field unquoting.
    """
    text = F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)) \
        .otherwise(line)
    fields = F.split(text, ",", -1)
    unquoted = F.transform(fields, lambda f: F.regexp_replace(f, r'^"(.*)"\z', "$1"))
    return F.when(line.contains('"'), unquoted).otherwise(fields)


def candidate_lines(lines: DataFrame) -> DataFrame:
    """Lines of objects under the two prediction prefixes.

    The prefix test is pushed into the Parquet scan; the exact path rules
    are applied later, once per file instead of once per line.
    """
    p = F.col("path")
    return lines.where(p.startswith("evaluation/") | p.startswith("inference/"))


def line_checks(lines: DataFrame, layout: Layout = WEEKLY) -> DataFrame:
    """Per-line flags of the acceptance rules, on prepared fields.

    Date, prediction and key checks apply to body lines with the layout's
    number of fields; a line of any other width already fails the shape rule.
    """
    fields = prepare_fields(F.col("line"))
    is_header = F.col("line_no") == 0
    body = ~is_header
    expected = F.array(*[F.lit(x) for x in layout.header])
    width = len(layout.header)
    full = F.size("fields") == width
    field = lambda n: F.when(body & full, F.try_element_at("fields", F.lit(n)))
    d, p = field(1), field(width)
    t = field(2) if width == 3 else F.lit(None).cast("string")
    null_pred = F.lower(p).isin(*NULL_PRED_MARKERS)
    num_pred = p.rlike(NUMBER_PATTERN)
    value = F.when(num_pred, p.try_cast("double"))
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("int")
    return (lines
            .withColumn("fields", fields)
            .select(
                *FILE,
                is_header.cast("int").alias("is_header"),
                (is_header & (F.col("fields") == expected)).cast("int").alias("header_ok"),
                (body & ~full).cast("int").alias("bad_shape"),
                flag(d == "").alias("undated"),
                flag((d != "") & layout.moment(d).isNull()).alias("bad_date"),
                flag(null_pred).alias("null_pred"),
                flag(~null_pred & ~num_pred).alias("bad_pred"),
                flag((value < 0) | (value > 1)).alias("out_of_range"),
                F.when(d != "", d).alias("key_date"),
                F.when(d != "", t).alias("key_ticker"),
                value.alias("pred")))


@dataclass
class FileJudgement:
    """Outcome of judging a set of prediction files.

    ``keys`` holds one row per (file, dated key) with the key's prediction;
    ``files`` one row per file with its counts, chosen flag and reason.
    """
    keys: DataFrame
    files: DataFrame
    layout: Layout = WEEKLY

    def accepted_rows(self) -> DataFrame:
        """The typed long table of accepted predictions."""
        good = self.files.where("accepted").select(*FILE, *FOLDER)
        return (self.keys.where("dated")
                .join(good, FILE)
                .select(*FOLDER,
                        self.layout.moment(F.col("key_date")).alias("obs_date"),
                        F.col("key_ticker").alias("ticker"), "pred"))

    def rejected_files(self) -> DataFrame:
        """Chosen files that break a rule, with the first rule broken."""
        return (self.files.where(F.col("chosen") & F.col("reason").isNotNull())
                .select(*FILE, *FOLDER, "reason"))


COUNTS = ["n_lines", "n_header", "header_ok", "n_bad_shape", "n_undated", "n_bad_date",
          "n_null_pred", "n_bad_pred", "n_out_of_range", "n_dup_keys"]


def tasks_for(lines: DataFrame, each: int = LINES_PER_TASK) -> int:
    """Partitions for work on single lines or predictions, so that a task's memory does not grow with the table."""
    return lines.count() // each + 1


def key_rows(lines: DataFrame, num_partitions: int | None = None, layout: Layout = WEEKLY) -> DataFrame:
    """One row per (file, dated key) with counts of every rule, plus one row
    per file for its undated lines."""
    checks = line_checks(candidate_lines(lines.select(*FILE, "line_no", "line")), layout)
    if num_partitions:
        # Keys seldom repeat, so adding them up before the shuffle would only fill the tasks' memory.
        checks = checks.repartition(num_partitions, *FILE, "key_date", "key_ticker")
    return (checks.groupBy(*FILE, "key_date", "key_ticker")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("is_header").alias("n_header"),
                 F.max("header_ok").alias("header_ok"),
                 F.sum("bad_shape").alias("n_bad_shape"),
                 F.sum("undated").alias("n_undated"),
                 F.sum("bad_date").alias("n_bad_date"),
                 F.sum("null_pred").alias("n_null_pred"),
                 F.sum("bad_pred").alias("n_bad_pred"),
                 F.sum("out_of_range").alias("n_out_of_range"),
                 F.max("pred").alias("pred"),
                 # An aggregate output, so that filters on it stay above the
                 # aggregate instead of re-parsing every line below it.
                 F.max(F.col("key_date").isNotNull()).alias("dated")))


def judge_files(lines: DataFrame, listing: DataFrame | None = None,
                num_partitions: int | None = None, keys: DataFrame | None = None,
                layout: Layout = WEEKLY) -> FileJudgement:
    """Judge every prediction file of ``lines``.

    ``listing`` (bucket, path[, size_bytes, updated_at]) names the files that
    compete for a folder; by default the files present in ``lines``.  A file
    in the listing with no line is judged ``empty``.  ``keys`` may pass the
    already computed (for example checkpointed) result of ``key_rows``.
    """
    if keys is None:
        keys = key_rows(lines, num_partitions, layout)
    per_file = (keys.groupBy(*FILE)
                .agg(F.sum("n").alias("n_lines"),
                     F.sum("n_header").alias("n_header"),
                     F.max("header_ok").alias("header_ok"),
                     *[F.sum(c).alias(c) for c in
                       ["n_bad_shape", "n_undated", "n_bad_date", "n_null_pred",
                        "n_bad_pred", "n_out_of_range"]],
                     F.sum(F.when(F.col("key_date").isNotNull(), F.col("n") - 1)
                           .otherwise(0)).alias("n_dup_keys"),
                     # The path again as an aggregate output: the path rules
                     # are then applied once per file, and filters on them
                     # cannot be pushed down to every line.
                     F.max("path").alias("_path")))
    if listing is None:
        files = (with_file_location(per_file, path="_path")
                 .where(F.col("stage").isNotNull()).drop("_path", *FOLDER))
    else:
        files = (prediction_files(listing).select(*FILE, *[c for c in listing.columns
                                                           if c not in FILE])
                 .dropDuplicates(FILE)
                 .join(per_file.drop("_path"), FILE, "left"))
        files = files.drop(*FOLDER)
    files = with_file_location(files)
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    files = files.select(*[c for c in files.columns if c not in COUNTS],
                         *[zero(c).alias(c) for c in COUNTS])
    folder = Window.partitionBy(*[F.col(c) for c in FOLDER])
    reason = (F.when(F.col("n_lines") == 0, "empty")
              .when(~F.col("header_ok"), "header")
              .when(F.col("n_bad_shape") > 0, "shape")
              .when(F.col("n_bad_date") > 0, "date")
              .when(F.col("n_bad_pred") > 0, "pred")
              .when(F.col("n_dup_keys") > 0, "duplicate_key"))
    files = (files
             .withColumn("n_files", F.count(F.lit(1)).over(folder))
             .withColumn("chosen", F.col("path") == F.max("path").over(folder))
             .withColumn("header_ok", F.col("header_ok") > 0)
             .withColumn("reason", reason)
             .withColumn("accepted", F.col("chosen") & F.col("reason").isNull()))
    return FileJudgement(keys=keys, files=files, layout=layout)


def series_targets(lines: DataFrame) -> DataFrame:
    """Realised values of hourly challenges: challenge, obs_date (a time) and target.

    They are the body lines of ``data/series.csv`` with six fields, a valid time first
    and an integer last; other lines are ignored and repeated lines repeat the target.
    """
    fields = F.col("fields")
    return (lines.where((F.col("path") == "data/series.csv") & (F.col("line_no") > 0))
            .select(F.col("bucket").alias("challenge"), prepare_fields(F.col("line")).alias("fields"))
            .where(F.size("fields") == 6)
            .select("challenge", valid_time(fields[0]).alias("obs_date"),
                    F.when(fields[5].rlike(r"^[+-]?[0-9]+\z"), fields[5].try_cast("long")).alias("target"))
            .dropna())


def accepted_predictions(lines: DataFrame) -> DataFrame:
    """Accepted rows of every prediction file, one file per user and round:
    challenge, stage, round_date, user_id, obs_date, ticker, pred."""
    return judge_files(lines).accepted_rows()


def write_predictions_table(rows: DataFrame, path: str) -> None:
    """Write the long table partitioned by challenge, stage and round_date.

    Dynamic partition overwrite replaces only the partitions present in
    ``rows``, so re-ingesting one round leaves the other rounds in place.
    """
    place = ("challenge", "stage", "round_date")
    (rows.hint("rebalance", *[F.col(c) for c in place])  # as repartition, but large rounds are written by several tasks
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*place)
     .parquet(path))
