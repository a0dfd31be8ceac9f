"""Notification messages to typed events.

A message's ``data`` is the base64 of UTF-8 text holding a JSON object
written with single quotes.  Decoding is base64, then UTF-8, then single
quotes read as double quotes, then JSON; a message that fails any step, or
whose members are not texts, goes to a rejects table instead of the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipster.streaming.runner import read_batches, run_to_end, write_batch

BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
EVENT_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("user", T.StringType()),
])


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``event``, ``email``, ``user`` and ``ok``."""
    raw = F.when(F.col("data").rlike(BASE64), F.try_to_binary(F.col("data"), F.lit("base64")))
    text = F.replace(F.try_validate_utf8(raw.cast("string")), F.lit("'"), F.lit('"'))
    # The JSON reader ignores what follows the first value.  Read as the only element of a
    # list, and again as the first of two, the text can only be one whole value.
    read = lambda end: F.try_parse_json(F.concat(F.lit("["), F.col("text"), F.lit(end)))
    parsed = messages.withColumn("text", text).withColumn("alone", read("]")).withColumn("followed", read(",0]"))
    part = lambda column, path: F.try_variant_get(column, path, "variant")
    kind = lambda name: F.schema_of_variant(part("alone", f"$[0].{name}"))
    optional = lambda name: F.coalesce(kind(name), F.lit("VOID")).isin("STRING", "VOID")
    whole = part("alone", "$[1]").isNull() & part("followed", "$[1]").isNotNull()
    ok = whole & (kind("event") == "STRING") & optional("email") & optional("user")
    return parsed.select("message_id", "data", F.coalesce(ok, F.lit(False)).alias("ok"), *(
        F.try_variant_get("alone", f"$[0].{name}", "string").alias(name) for name in ("event", "email", "user")))


def events(decoded: DataFrame) -> DataFrame:
    return decoded.where("ok").select("message_id", "event", "email", "user")


def rejects(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("ok")).select("message_id", "data")


def decode_stream(spark: SparkSession, messages_stream: DataFrame, root: str) -> None:
    """Decode every message of the stream once into events and rejects.

    A message delivered again has the same ``message_id`` and is passed over.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch).persist()
        write_batch(events(decoded), f"{root}/events", batch_id)
        write_batch(rejects(decoded), f"{root}/rejects", batch_id)
        decoded.unpersist()

    run_to_end(messages_stream.dropDuplicates(["message_id"]).writeStream.foreachBatch(on_batch), f"{root}/checkpoint")


def decoded_events(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/events", EVENT_SCHEMA)
