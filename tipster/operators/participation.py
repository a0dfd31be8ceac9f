"""Who takes part: artifacts, enrolment markers, deliveries and reminders.

Everything here is derived from the storage listing (``objects``) and the
user registry.  Challenge buckets are named after the challenge; user
buckets are named by the registry's ``bucket_id`` and hold per-challenge
markers such as ``<challenge>/active/active.txt``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipster.functions.timing import at_time, elapsed_micros
from tipster.sources.submissions import valid_date

ARTIFACT_PATTERN = r"^artifacts/([^/]+)/.+"
EVALUATION_PATTERN = r"^evaluation/([^/]+)/.+"
LIVE_OBJECT_PATTERN = r"^inference/([^/]+)/predictions/([^/]+)/[^/]+\z"
# A delivery counts at any depth below the user's folder; judged files stand directly in it.
DELIVERY_PATTERN = r"^inference/([^/]+)/predictions/([^/]+)/.+"
MARKER_PATTERN = r"^([^/]+)/active/active\.txt\z"


def artifact_users(objects: DataFrame) -> DataFrame:
    """Distinct (challenge, user_id) with an object under artifacts/<user>/."""
    return (objects.where(F.col("path").rlike(ARTIFACT_PATTERN))
            .select(F.col("bucket").alias("challenge"),
                    F.regexp_extract("path", ARTIFACT_PATTERN, 1).alias("user_id"))
            .distinct())


def active_markers(objects: DataFrame) -> DataFrame:
    """Enrolment markers: (challenge, bucket_id) of <challenge>/active/active.txt."""
    return (objects.where(F.col("path").rlike(MARKER_PATTERN))
            .select(F.regexp_extract("path", MARKER_PATTERN, 1).alias("challenge"),
                    F.col("bucket").alias("bucket_id"))
            .distinct())


def round_participation(objects: DataFrame, registry: DataFrame) -> DataFrame:
    """Users with a model per challenge, split by enrolment marker."""
    users = registry.select("user_id", "bucket_id")
    markers = active_markers(objects).withColumn("active", F.lit(True))
    return (artifact_users(objects).join(users, "user_id")
            .join(markers, ["challenge", "bucket_id"], "left")
            .select("challenge", "user_id", "bucket_id",
                    F.coalesce("active", F.lit(False)).alias("active")))


def live_deliveries(objects: DataFrame) -> DataFrame:
    """(challenge, round_date, user_id) of every object under a round's
    prediction folder, of any size or name."""
    return (objects.where(F.col("path").rlike(DELIVERY_PATTERN))
            .select(F.col("bucket").alias("challenge"),
                    valid_date(F.regexp_extract("path", DELIVERY_PATTERN, 1)).alias("round_date"),
                    F.regexp_extract("path", DELIVERY_PATTERN, 2).alias("user_id"))
            .where(F.col("round_date").isNotNull())
            .distinct())


def latest_live_round(objects: DataFrame) -> DataFrame:
    """Each challenge's latest live round date seen in its bucket."""
    return (live_deliveries(objects).groupBy("challenge")
            .agg(F.max("round_date").alias("round_date")))


def next_round(objects: DataFrame) -> DataFrame:
    """The date of each challenge's next weekly round; a challenge without a live round has none."""
    return latest_live_round(objects).select("challenge", F.date_add("round_date", 7).alias("next_round"))


def pending_submissions(objects: DataFrame, registry: DataFrame) -> DataFrame:
    """Enrolled users who have not delivered for their challenge's latest round."""
    latest = latest_live_round(objects)
    enrolled = round_participation(objects, registry).where("active")
    delivered = live_deliveries(objects)
    pending = (enrolled.join(latest, "challenge")
               .join(delivered, ["challenge", "round_date", "user_id"], "left_anti")
               .select("challenge", "round_date", "user_id"))
    return pending.withColumn("n_pending", F.count(F.lit(1)).over(
        Window.partitionBy("challenge")))


def challenge_names(objects: DataFrame) -> DataFrame:
    """Buckets holding challenge data (artifacts, evaluation or inference)."""
    return (objects.where(F.col("path").rlike(r"^(artifacts|evaluation|inference)/"))
            .select(F.col("bucket").alias("challenge")).distinct())


def spread_over_challenges(df: DataFrame, challenges: DataFrame) -> DataFrame:
    """Repeat every row of ``df`` once per challenge, as the callers ask for every pair."""
    return df.crossJoin(challenges)


def reminder_audience(objects: DataFrame, registry: DataFrame) -> DataFrame:
    """Live registered addresses not enrolled in each challenge."""
    live = registry.where(F.col("deleted_on").isNull())
    spread = spread_over_challenges(live, challenge_names(objects))
    not_enrolled = spread.join(active_markers(objects), ["challenge", "bucket_id"], "left_anti")
    pick = F.max_by(F.struct("username", "bucket_id"), F.struct("created_on", "user_id"))
    return (not_enrolled.groupBy("challenge", "user_email").agg(pick.alias("r"))
            .select("challenge", "user_email", "r.username", "r.bucket_id"))


def remaining_markers(objects: DataFrame, registry: DataFrame,
                      live_files: DataFrame) -> DataFrame:
    """Enrolment markers left after clearing the latest round's participants.

    ``live_files`` are the accepted live files (challenge, round_date,
    user_id).  Running this again on its own result clears nothing more.
    """
    latest = latest_live_round(objects)
    took_part = (live_files.select("challenge", "round_date", "user_id").distinct()
                 .join(latest, ["challenge", "round_date"], "left_semi")
                 .select("challenge", "user_id"))
    owners = registry.select("bucket_id", "user_id").dropDuplicates(["bucket_id"])
    markers = active_markers(objects).join(owners, "bucket_id", "left")
    return (markers.join(took_part, ["challenge", "user_id"], "left_anti")
            .select("challenge", "user_id", "bucket_id"))


def late_submissions(objects: DataFrame, ensemble_hour: int = 18,
                     wait_hours: int = 1, days_after: int = 2) -> DataFrame:
    """Live prediction objects updated after their round's collection deadline."""
    d = valid_date(F.regexp_extract("path", LIVE_OBJECT_PATTERN, 1))
    deadline = at_time(F.date_add(F.col("round_date"), days_after), ensemble_hour + wait_hours)
    late_micros = elapsed_micros(F.col("deadline"), F.col("updated_at"))
    return (objects.where(F.col("path").rlike(LIVE_OBJECT_PATTERN))
            .withColumn("round_date", d)
            .where(F.col("round_date").isNotNull())
            .withColumn("deadline", deadline)
            .where(F.col("updated_at") > F.col("deadline"))
            .select(F.col("bucket").alias("challenge"), "round_date",
                    F.regexp_extract("path", LIVE_OBJECT_PATTERN, 2).alias("user_id"),
                    "path", "updated_at",
                    F.floor(late_micros / F.lit(60_000_000)).cast("long").alias("minutes_late")))


def round_calendar(perimeter: DataFrame) -> DataFrame:
    """Schedule of each round from its observation date (a Friday)."""
    s = F.date_sub(F.col("obs_date"), 5)
    return (perimeter.where(F.col("obs_date").isNotNull()).select("obs_date").distinct()
            .withColumn("interval_start", s)
            .select("obs_date", "interval_start",
                    at_time(F.date_add("interval_start", 1), 0).alias("upload_opens"),
                    at_time(F.date_add("interval_start", 7), 12).alias("upload_closes"),
                    at_time(F.date_add("interval_start", 7), 18).alias("ensemble_run_at"),
                    at_time(F.date_add("interval_start", 7), 19).alias("prize_run_at"),
                    F.date_sub("interval_start", 2).alias("prize_ref_date")))


def resolve_job_emails(jobs: DataFrame, registry: DataFrame) -> DataFrame:
    """Live registry rows of every e-mail address seen in the job log."""
    emails = jobs.select("user_email").distinct()
    live = registry.where(F.col("deleted_on").isNull())
    return (emails.join(live, "user_email")
            .select("user_email", "user_id", "bucket_id", "dataset_id"))


def shadowed_files(files: DataFrame) -> DataFrame:
    """Prediction files sharing a folder with others; which one is taken.

    ``files`` are located prediction objects (challenge, stage, round_date,
    user_id, path, size_bytes, updated_at).
    """
    folder = Window.partitionBy("challenge", "stage", "round_date", "user_id")
    return (files.withColumn("n_files", F.count(F.lit(1)).over(folder))
            .where(F.col("n_files") >= 2)
            .withColumn("chosen", F.col("path") == F.max("path").over(folder))
            .select("challenge", "stage", "round_date", "user_id", "path", "n_files",
                    "chosen", "size_bytes", "updated_at"))


# E-mail domain of the house bot accounts.
BOT_DOMAIN = "@bots.platform.example.net"


def bot_accounts(registry: DataFrame, domain: str = BOT_DOMAIN) -> DataFrame:
    """Live registry rows of the house bots."""
    return registry.where(F.col("deleted_on").isNull() & F.col("user_email").endswith(domain))


def enrol(markers: DataFrame, registry: DataFrame, users: DataFrame,
          challenges: DataFrame) -> DataFrame:
    """Markers after enrolling ``users`` (user_id) in every challenge.

    ``markers`` are (challenge, user_id, bucket_id) rows; only undeleted
    users are enrolled, and a user already flagged keeps one marker, so
    enrolling twice changes nothing.
    """
    live = (registry.where(F.col("deleted_on").isNull())
            .join(users.select("user_id").distinct(), "user_id")
            .select("user_id", "bucket_id"))
    added = spread_over_challenges(live, challenges).select("challenge", "user_id", "bucket_id")
    return (markers.select("challenge", "user_id", "bucket_id").unionByName(added)
            .dropDuplicates(["challenge", "bucket_id"]))
