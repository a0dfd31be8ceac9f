"""File sources and sinks: gzip CSV exports for model runs, sharded loads,
typed positional loads of prediction files, and layer snapshots.

Writes go through Spark's writers, so an export or a snapshot is as
parallel as the data.  Exported part files are then renamed in place to
the ``<table>___<k>.csv.gz`` names model runs expect, with the Hadoop file
system API, which works the same on local disks and cluster storage.
"""

from __future__ import annotations

import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipster.session import ensure_checkpoint_dir
from tipster.sources.submissions import LINES_PER_TASK, NUMBER_PATTERN, prediction_files, prepare_fields, valid_date

SHARD_SEP = "___"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[tuple[str, int]]:
    """(path, size) of every file under ``folder``, recursively."""
    fs, root, _ = _fs(spark, folder)
    if not fs.exists(root):
        return []
    it = fs.listFiles(root, True)
    out = []
    while it.hasNext():
        st = it.next()
        p = st.getPath().toString()
        if p.endswith(suffix):
            out.append((p, int(st.getLen())))
    return sorted(out)


def has_files(spark: SparkSession, folder: str, suffix: str = "") -> bool:
    """Whether any file lies under ``folder``; the search ends at the first."""
    fs, root, _ = _fs(spark, folder)
    found = fs.listFiles(root, True) if fs.exists(root) else None
    while found and found.hasNext():
        if found.next().getPath().getName().endswith(suffix):
            return True
    return False


def table_name_of(path: str) -> str:
    """Table name of an exported file: its name before the first dot and
    before the shard separator."""
    base = path.rstrip("/").rsplit("/", 1)[-1]
    return base.split(".", 1)[0].split(SHARD_SEP, 1)[0]


def write_csv_table(spark: SparkSession, df: DataFrame, folder: str, name: str,
                    shards: int | None = None) -> list[tuple[str, int]]:
    """Write ``df`` as gzip CSV with a header into ``folder``/``name``,
    replacing an earlier export there, and name the shards
    ``<name>___<k>.csv.gz``.  Returns (path, size) of the files written."""
    target = f"{folder.rstrip('/')}/{name}"
    data = df if shards is None else df.repartition(shards)
    (data.write.mode("overwrite").option("header", True).option("compression", "gzip")
     .csv(target))
    fs, _, jvm = _fs(spark, target)
    parts = [p for p, _ in list_files(spark, target, ".csv.gz")
             if p.rsplit("/", 1)[-1].startswith("part-")]
    for k, p in enumerate(parts):
        dst = f"{p.rsplit('/', 1)[0]}/{name}{SHARD_SEP}{k}.csv.gz"
        fs.rename(jvm.org.apache.hadoop.fs.Path(p), jvm.org.apache.hadoop.fs.Path(dst))
    return list_files(spark, target, ".csv.gz")


def shards_by_header(spark: SparkSession, paths: list[str]) -> list[tuple[DataFrame, list[str]]]:
    """The files of each header line, read in one scan, next to their paths."""
    headers = (spark.read.text(paths).withColumn("_file", F.input_file_name())
               .groupBy("_file").agg(F.first("value").alias("header")).collect())
    by_header: dict[str, list[str]] = {}
    for r in headers:
        by_header.setdefault(r.header, []).append(r._file)
    return [(spark.read.option("header", True).csv(sorted(files)), sorted(files)) for _, files in sorted(by_header.items())]


def read_csv_shards(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read CSV shards with headers and concatenate them by column name.

    Shards are grouped by their header line first, so files that share a
    header are read in one scan; groups are then unioned by name, a column
    missing from a group giving nulls.
    """
    return reduce(lambda one, two: one.unionByName(two, allowMissingColumns=True),
                  (part for part, _ in shards_by_header(spark, paths)))


def load_sharded_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every table of an exported folder: ``name -> DataFrame``."""
    groups: dict[str, list[str]] = {}
    for p, _ in list_files(spark, folder, ".csv.gz"):
        groups.setdefault(table_name_of(p), []).append(p)
    return {name: read_csv_shards(spark, paths) for name, paths in sorted(groups.items())}


def typed_prediction_rows(lines: DataFrame) -> DataFrame:
    """Load every prediction file by column position.

    Line 0 is skipped whatever it holds.  A file loads only if each other
    line has three fields, an empty or valid yyyy-mm-dd date and an empty or
    numeric prediction; a failing file contributes no row at all.
    """
    files = prediction_files(lines.select("bucket", "path", "line_no", "line"))
    body = (files.where(F.col("line_no") != 0)
            .withColumn("f", prepare_fields(F.col("line"))))
    d, p = F.try_element_at("f", F.lit(1)), F.try_element_at("f", F.lit(3))
    ok = ((F.size("f") == 3)
          & ((d == "") | valid_date(d).isNotNull())
          & ((p == "") | p.rlike(NUMBER_PATTERN)))
    checked = body.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    bad = checked.where(~F.col("_ok")).select("bucket", "path").distinct()
    return (checked.join(bad, ["bucket", "path"], "left_anti")
            .select("challenge", "path", "line_no",
                    F.when(d != "", F.try_to_date(d, "yyyy-MM-dd")).alias("obs_date"),
                    F.try_element_at("f", F.lit(2)).alias("ticker"),
                    F.when(p != "", p.try_cast("double")).alias("pred")))


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame], dest: str) -> DataFrame:
    """Copy each table whole to ``dest/<name>.parquet``, replacing the copy,
    and report source and copied row counts per table."""
    parts = []
    for name, df in tables.items():
        target = f"{dest.rstrip('/')}/{name}.parquet"
        df.write.mode("overwrite").parquet(target)
        copied = spark.read.schema(df.schema).parquet(target)
        src = df.agg(F.count(F.lit(1)).alias("source_rows")).withColumn("table_name", F.lit(name))
        dst = copied.agg(F.count(F.lit(1)).alias("copied_rows")).withColumn("table_name", F.lit(name))
        parts.append(src.join(dst, "table_name"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", "source_rows", "copied_rows")


# Exported tables of a challenge and the panel layer each holds.
LAYER_TABLES = {"d_train": "train", "d_holdout": "holdout", "d_inference": "inference"}


def layer_columns(name: str) -> list[str]:
    from tipster.sources.tables import FEATURE_COLUMNS
    cols = ["obs_date", "ticker", *FEATURE_COLUMNS]
    return cols + ["target_variable"] if name == "d_train" else cols


def export_layers(spark: SparkSession, panel: DataFrame, out_dir: str,
                  shards: int | None = None) -> DataFrame:
    """Export every challenge's layers as gzip CSV under ``<challenge>/data``.

    Returns the manifest: challenge, table_name, n_rows, n_columns, n_files,
    bytes.  Re-exporting a challenge replaces its earlier files.
    """
    counts = {(r.challenge, r.layer): r.n for r in
              panel.groupBy("challenge", "layer").agg(F.count(F.lit(1)).alias("n")).collect()}
    challenges, out_dir = sorted({c for c, _ in counts}), out_dir.rstrip("/")
    earlier = {p.rsplit("/", 1)[0] for p, _ in list_files(spark, out_dir)}
    fs, root, jvm = _fs(spark, out_dir)
    base = fs.makeQualified(root).toString().rstrip("/")
    staged = f"{out_dir}/_staged-{uuid.uuid4().hex}"
    written: dict[tuple[str, str], list[int]] = {}
    for name, layer in LAYER_TABLES.items():
        # One pass writes the table of every challenge; the files then move to the challenges' folders.
        rows = panel.where(F.col("layer") == layer).select(F.col("challenge").alias("_c"), *layer_columns(name))
        if shards:
            rows = rows.withColumn("_s", F.pmod(F.xxhash64("obs_date", "ticker"), F.lit(shards))).repartition("_c", "_s")
        else:
            rows = rows.hint("rebalance", F.col("_c"))
        (rows.write.option("header", True).option("compression", "gzip")
         .partitionBy("_c", *["_s"] * bool(shards)).csv(f"{staged}/{name}"))
        for path, size in list_files(spark, f"{staged}/{name}", ".csv.gz"):
            challenge = unquote(path.split("/_c=", 1)[1].split("/", 1)[0])
            target = f"{base}/{challenge}/data/{name}"
            sizes = written.setdefault((challenge, name), [])
            if not sizes:
                if target in earlier:
                    _empty_folder(spark, target)
                fs.mkdirs(jvm.org.apache.hadoop.fs.Path(target))
            moved = jvm.org.apache.hadoop.fs.Path(f"{target}/{name}{SHARD_SEP}{len(sizes)}.csv.gz")
            if not fs.rename(jvm.org.apache.hadoop.fs.Path(path), moved):
                raise OSError(f"cannot move {path} to {moved}")
            sizes.append(size)
    fs.delete(jvm.org.apache.hadoop.fs.Path(staged), True)
    rows = []
    for c in challenges:
        for name, layer in LAYER_TABLES.items():
            cols = layer_columns(name)
            if (c, name) not in written:  # no rows: a file with the header alone
                empty = spark.createDataFrame([], panel.select(*cols).schema)
                written[c, name] = [size for _, size in write_csv_table(spark, empty, f"{out_dir}/{c}/data", name, 1)]
            rows.append((c, name, int(counts.get((c, layer), 0)), len(cols), len(written[c, name]), sum(written[c, name])))
    schema = "challenge string, table_name string, n_rows bigint, n_columns int, n_files int, bytes bigint"
    return spark.createDataFrame(rows, schema)


def _empty_folder(spark: SparkSession, path: str) -> None:
    """Replace an earlier export by nothing: a partitioned write of no rows leaves no files."""
    (spark.createDataFrame([], "value string, part string").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("part").text(path))


def differing(loaded: DataFrame, source: DataFrame, by: str) -> DataFrame:
    """Values of ``by`` whose rows in ``loaded`` and ``source`` differ as multisets.

    Loaded text is cast to the source's column types, then both sides are
    counted per distinct row with opposite signs in one aggregate.
    """
    cols = source.columns
    typed = loaded.select(*[(F.col(c) if c in loaded.columns else F.lit(None)).cast(source.schema[c].dataType).alias(c)
                            for c in cols])
    signed = (typed.withColumn("_n", F.lit(1))
              .unionByName(source.withColumn("_n", F.lit(-1))))
    return signed.groupBy(*cols).agg(F.sum("_n").alias("_d")).where("_d != 0").select(by).distinct()


BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def import_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the files below ``folder``: bucket (its first folder), path, size_bytes, line_no and line.

    Only a newline character ends a line; carriage returns, quotes and byte-order marks stay.
    Large files are read in blocks by several tasks, and each block's lines are numbered on
    from those of the blocks before it.  Empty files have no lines.  Like all of Spark's
    readers, it passes over names that start with ``_`` or a full stop.
    """
    ensure_checkpoint_dir(spark)
    fs, root, _ = _fs(spark, folder)
    plain = lambda path: F.regexp_replace(path, "^[A-Za-z0-9]+:/+", "/")
    file = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    base = plain(F.lit(fs.makeQualified(root).toString().rstrip("/")))
    lines = (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
             .select(F.substr(plain(file), F.length(base) + 2).alias("file"), F.col("_metadata.file_size").alias("size_bytes"),
                     F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"),
                     F.col("value").alias("line")))
    blocks = lines.groupBy("file", "block").agg(F.min("id").alias("first"), F.count("*").alias("n"), F.max("size_bytes").alias("size"),
                                                F.sum(F.octet_length("line") + 1).alias("read"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # The reader drops a byte-order mark; then the file is at least two bytes longer than its lines.
    marked = F.max("size").over(Window.partitionBy("file")) - F.sum("read").over(Window.partitionBy("file")) >= 2
    blocks = blocks.select("file", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                           "n", marked.alias("marked"))
    blocks = blocks.checkpoint()
    tasks = (blocks.agg(F.sum("n")).first()[0] or 0) // LINES_PER_TASK + 1
    number = F.col("id") + F.col("shift")
    text = F.when(F.col("marked") & (number == 0), F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line"))
    return lines.repartition(tasks, "file", "block").join(blocks, ["file", "block"]).select(
        F.substring_index("file", "/", 1).alias("bucket"), F.substr("file", F.instr("file", "/") + 1).alias("path"), "size_bytes",
        number.alias("line_no"), text.alias("line"))
