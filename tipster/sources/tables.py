"""Explicit schemas of the tournament tables and a typed reader.

Every table is read with its declared schema, so a job never depends on
schema inference and a scan reads only the columns a plan asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Look-back horizons, in weeks, of the panel's return and range features.
HORIZONS = (1, 2, 3, 4, 6, 8, 12, 16, 20, 24, 48)
# Price fields of the return features, then of the range features.
RETURN_FIELDS = ("open", "high", "low", "close")
RANGE_FIELDS = ("open", "high", "low", "close", "volume")

FEATURE_COLUMNS = tuple(
    [f"ret_{f}_{h}w" for f in RETURN_FIELDS for h in HORIZONS]
    + [f"range_{f}_{h}w" for f in RANGE_FIELDS for h in HORIZONS]
)

S, L, I, D, TS, DT, B = (T.StringType(), T.LongType(), T.IntegerType(),
                         T.DoubleType(), T.TimestampNTZType(), T.DateType(),
                         T.BooleanType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "user_registry": _struct(
        ("user_id", S), ("user_email", S), ("username", S), ("created_on", TS),
        ("deleted_on", TS), ("bucket_id", S), ("dataset_id", S)),
    "objects": _struct(
        ("bucket", S), ("path", S), ("size_bytes", L), ("updated_at", TS)),
    "submission_lines": _struct(
        ("bucket", S), ("path", S), ("line_no", L), ("line", S)),
    "targets": _struct(
        ("obs_date", DT), ("ticker", S), ("target_variable", L), ("challenge", S)),
    "panel": _struct(
        ("challenge", S), ("layer", S), ("obs_date", DT), ("ticker", S),
        *[(c, D) for c in FEATURE_COLUMNS], ("target_variable", L)),
    "perimeter": _struct(("obs_date", DT), ("ticker", S), ("challenge", S)),
    "ticker_map": _struct(("yahoo_ticker", S), ("bloomberg_ticker", S)),
    "rate_card": _struct(
        ("resource_id", T.ShortType()), ("resource_desc", S), ("zone", S),
        ("cost_per_unit", T.DecimalType(12, 6)), ("bill_per_unit", T.DecimalType(12, 6)),
        ("currency", S), ("unit", S)),
    "task_runs": _struct(
        ("workflow_id", S), ("dag_id", S), ("user_id", S), ("task_id", S),
        ("try_number", I), ("state", S), ("start_ts", TS), ("end_ts", TS),
        ("duration", D), ("machine_type", S), ("disk_type", S), ("disk_size", I),
        ("zone", S), ("transfer_log", S), ("job_ids", T.ArrayType(S, True)),
        ("capacity_error", B)),
    "warehouse_jobs": _struct(
        ("job_id", S), ("user_email", S), ("job_type", S), ("state", S),
        ("location", S), ("created", TS), ("ended", TS), ("bytes_billed", L),
        ("table_bytes", L),
        ("destination", _struct(("table_id", S), ("location", S), ("created", TS),
                                ("expires", TS), ("num_bytes", L)))),
    "cloud_usage": _struct(
        ("task_id", S), ("user_id", S), ("workflow_id", S), ("job_id", S),
        ("registry_timestamp", TS), ("resource_id", T.ShortType()), ("zone", S),
        ("uptime_seconds", I), ("volume_gb", T.DecimalType(20, 9))),
    "ledger": _struct(
        ("user_id", S), ("workflow_id", S), ("workflow_type", S), ("currency", S),
        ("external_transaction_id", S), ("transaction_timestamp", TS),
        ("transaction_side", B), ("transaction_type", S),
        ("amount", T.DecimalType(18, 2))),
    "payments": _struct(
        ("user_id", S), ("paid_at", TS), ("currency", S), ("amount", T.DecimalType(18, 2)),
        ("external_transaction_id", S)),
    "messages": _struct(("message_id", S), ("data", S)),
    "workflow_runs": _struct(
        ("workflow_id", S), ("user_id", S), ("challenge", S), ("started_at", TS), ("round_date", DT)),
    "forecast_lines": _struct(
        ("bucket", S), ("path", S), ("line_no", L), ("line", S)),
}

TABLE_NAMES = tuple(SCHEMAS)
# Feeds of outside services, which are no part of the production layers.
FEEDS = ("payments", "messages", "workflow_runs", "forecast_lines")
LAYER_TABLES = tuple(name for name in SCHEMAS if name not in FEEDS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def reader(spark: SparkSession, data_dir: str):
    """A ``name -> DataFrame`` function bound to one data folder."""
    return lambda name: read_table(spark, data_dir, name)
