"""Closing live rounds while uploads land.

A round waits for the players whose runs were made for it.  It closes when the last of them
has delivered, or when the hour's wait is over.  Time is that of the uploads: a round's end
has come once a later upload has been seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipster.functions.timing import at_time
from tipster.operators.participation import LIVE_OBJECT_PATTERN
from tipster.sources.submissions import valid_date
from tipster.streaming.runner import read_batches, run_to_end, write_batch

ROUND = ["challenge", "round_date"]
CLOSED = ["closed_at", "complete", "n_expected", "n_delivered", "missing"]
TABLES = {
    "deliveries": "challenge string, round_date date, user_id string, delivered_at timestamp_ntz",
    "reached": "reached timestamp_ntz",
    "closed": ("challenge string, round_date date, closed_at timestamp_ntz, complete boolean, n_expected long, "
               "n_delivered long, missing array<string>"),
}


def deliveries(objects: DataFrame) -> DataFrame:
    """When each user first delivered to each round."""
    part = lambda n: F.regexp_extract("path", LIVE_OBJECT_PATTERN, n)
    return (objects.where(F.col("path").rlike(LIVE_OBJECT_PATTERN))
            .groupBy(F.col("bucket").alias("challenge"), valid_date(part(1)).alias("round_date"), part(2).alias("user_id"))
            .agg(F.min("updated_at").alias("delivered_at")).where("round_date is not null"))


def closed_rounds(awaited: DataFrame, delivered: DataFrame, reached) -> DataFrame:
    """The rounds of ``awaited`` (challenge, round_date, user_id) that have ended by ``reached``.

    A round ends at 18:00 on its second day after, or later with the last delivery, but at 19:00
    at the latest.
    """
    first, last = (at_time(F.date_add("round_date", 2), hour) for hour in (18, 19))
    players = awaited.join(delivered.groupBy(*ROUND, "user_id").agg(F.min("delivered_at").alias("delivered_at")),
                           [*ROUND, "user_id"], "left")
    in_time = F.when(F.col("delivered_at") <= last, F.col("delivered_at"))
    rounds = (players.withColumn("in_time", in_time).groupBy(*ROUND)
              .agg(F.count("*").alias("n_expected"), F.count("in_time").alias("n_delivered"), F.max("in_time").alias("latest"),
                   F.sort_array(F.collect_list(F.when(F.col("in_time").isNull(), F.col("user_id")))).alias("missing"))
              .withColumn("complete", F.col("n_delivered") == F.col("n_expected"))
              .withColumn("closed_at", F.when(F.col("complete"), F.greatest("latest", first)).otherwise(last)))
    return rounds.where(F.col("closed_at") <= F.lit(reached).cast("timestamp_ntz")).select(*ROUND, *CLOSED)


def _kept(spark: SparkSession, root: str, name: str, before: int | None = None) -> DataFrame:
    return read_batches(spark, f"{root}/{name}", T.StructType.fromDDL(TABLES[name]), before)


def close_rounds(spark: SparkSession, objects: DataFrame, runs: DataFrame, root: str) -> None:
    """Follow the stream of uploads to the end of what is there, and emit each round once, when it closes.

    ``runs`` names the players of each round.  Deliveries and closings are kept below ``root``
    by batch, so a replayed batch replaces its own, and a restart goes on where the stream stopped.
    """
    awaited = runs.where(F.col("round_date").isNotNull()).select(*ROUND, "user_id").distinct()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(deliveries(batch), f"{root}/deliveries", batch_id)
        write_batch(batch.agg(F.max("updated_at").alias("reached")), f"{root}/reached", batch_id)
        reached = _kept(spark, root, "reached", batch_id + 1).agg(F.max("reached")).first()[0]
        waiting = awaited.join(_kept(spark, root, "closed", batch_id), ROUND, "left_anti")
        oldest = waiting.agg(F.min("round_date")).first()[0]
        if reached is None or oldest is None:
            return
        # Rounds that closed long ago are not read again.
        known = _kept(spark, root, "deliveries", batch_id + 1).where(F.col("round_date") >= F.lit(oldest))
        write_batch(closed_rounds(waiting, known, reached), f"{root}/closed", batch_id)

    run_to_end(objects.writeStream.foreachBatch(on_batch), f"{root}/checkpoint")


def closings(spark: SparkSession, root: str) -> DataFrame:
    """All rounds that the stream has closed."""
    return _kept(spark, root, "closed")
