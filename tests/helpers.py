"""Small builders of typed test frames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tipster.sources.tables import SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A frame with the schema of a tournament table; absent fields are null."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def lines_of(bucket: str, path: str, text: list[str]) -> list[dict]:
    return [{"bucket": bucket, "path": path, "line_no": i, "line": t} for i, t in enumerate(text)]


def ts(*args) -> dt.datetime:
    return dt.datetime(*args)


def d(*args) -> dt.date:
    return dt.date(*args)
