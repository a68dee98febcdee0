"""Enriching app events with the user dimension snapshot in force at event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import parse_utc
from eventlens.sources.tables import read_table

def dimension_snapshots(users: DataFrame) -> DataFrame:
    """One row per (snapshot_ts, user_id); copies within a snapshot collapse to one."""
    return users.groupBy("snapshot_ts", "user_id").agg(
        F.min("user_name").alias("user_name"), F.min("user_age").alias("user_age"))


def assign_snapshot(events: DataFrame, snapshot_times: DataFrame, ts: str) -> DataFrame:
    """Add ``snapshot_ts``: the latest snapshot at or before ``ts``, or the first one for earlier rows.

    The schedule is one sorted array, which every event searches by halving steps, so an event costs
    about the same with a snapshot every five seconds (half a million a month) as with one a day.
    """
    schedule = snapshot_times.agg(F.sort_array(F.collect_set("snapshot_ts")).alias("times")).select(
        F.struct("times", F.size("times").alias("n"))).scalar()
    steps = F.array(*(F.lit(1 << k) for k in range(24, -1, -1)))

    def advance(at, step):
        """Take the step if the snapshot there is still not after the event."""
        further = (at + step < F.col("_schedule.n")) & (F.get("_schedule.times", at + step) <= F.col(ts))
        return F.when(further, at + step).otherwise(at)

    placed = events.withColumn("_schedule", schedule)
    return placed.withColumn("snapshot_ts", F.get("_schedule.times", F.aggregate(steps, F.lit(0), advance))).drop("_schedule")


def enrich(events: DataFrame, users: DataFrame) -> DataFrame:
    """Events with user name and age from the dimension snapshot in force."""
    timed = (events.select("user_id", parse_utc("event_time", "yyyy-MM-dd HH:mm:ss").alias("event_ts"),
                           "event_type", "product_id")
             .filter(F.col("event_ts").isNotNull()))
    dim = dimension_snapshots(users)
    placed = assign_snapshot(timed, users.select("snapshot_ts").distinct(), "event_ts")
    return (placed.join(dim, on=["snapshot_ts", "user_id"], how="inner")
            .select("user_id", "event_ts", "event_type", "product_id", "user_name", "user_age"))


def enrich_app_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """App events with name and age from the user snapshot in force at event time."""
    return enrich(read_table(spark, base_dir, "app_events"), read_table(spark, base_dir, "app_users"))


ENRICH_APP_EVENTS_SQL = """
WITH e AS (SELECT user_id, try_strptime(event_time || '+0000', '%Y-%m-%d %H:%M:%S%z') AS event_ts,
                  event_type, product_id FROM app_events),
s AS (SELECT DISTINCT snapshot_ts FROM app_users),
u AS (SELECT snapshot_ts, user_id, min(user_name) AS user_name, min(user_age) AS user_age
      FROM app_users GROUP BY 1, 2),
es AS (SELECT e.*, coalesce((SELECT max(snapshot_ts) FROM s WHERE s.snapshot_ts <= e.event_ts),
                            (SELECT min(snapshot_ts) FROM s)) AS snap
       FROM e WHERE event_ts IS NOT NULL)
SELECT es.user_id, es.event_ts, es.event_type, es.product_id, u.user_name, u.user_age
FROM es JOIN u ON u.snapshot_ts = es.snap AND u.user_id = es.user_id
"""


def dimension_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user dimension as an enrichment job loads it: the newest snapshot, one row per user.

    A streaming enrichment job re-reads this every five seconds through
    :class:`eventlens.streaming.enrichment.DimensionCache` (over JDBC in
    production) and joins with the fresh copy.
    """
    from eventlens.streaming.enrichment import newest_snapshot
    return newest_snapshot(read_table(spark, base_dir, "app_users"))


DIMENSION_RELOAD_SQL = """
SELECT user_id, min(snapshot_ts) AS snapshot_ts, min(user_name) AS user_name, min(user_age) AS user_age
FROM app_users WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM app_users) GROUP BY user_id
"""


def event_time_quarantine(events: DataFrame) -> DataFrame:
    """App events whose event_time is missing or not 'yyyy-MM-dd HH:mm:ss', kept as stored."""
    parsed = parse_utc("event_time", "yyyy-MM-dd HH:mm:ss")
    return events.filter(parsed.isNull()).withColumn(
        "reason", F.when(F.col("event_time").isNull(), "no_event_time").otherwise("bad_event_time"))


def app_event_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of the enrichment: events whose time is missing or does not parse."""
    return event_time_quarantine(read_table(spark, base_dir, "app_events"))


APP_EVENT_QUARANTINE_SQL = """
SELECT *, CASE WHEN event_time IS NULL THEN 'no_event_time' ELSE 'bad_event_time' END AS reason
FROM app_events WHERE try_strptime(event_time || '+0000', '%Y-%m-%d %H:%M:%S%z') IS NULL
"""


def dimension_versions(users: DataFrame) -> DataFrame:
    """Each user's names and ages with the time from which and until which readings showed them.

    A version ends at the first reading that shows something else or no such user.
    """
    # The schedule has one row per reading of the whole table, so one task can put it in order.
    schedule = users.select("snapshot_ts").distinct().withColumn(
        "_next", F.lead("snapshot_ts").over(Window.orderBy("snapshot_ts")))
    by_time = Window.partitionBy("user_id").orderBy("snapshot_ts")
    goes_on = ((F.lag("_next").over(by_time) == F.col("snapshot_ts"))
               & F.lag("user_name").over(by_time).eqNullSafe(F.col("user_name"))
               & F.lag("user_age").over(by_time).eqNullSafe(F.col("user_age")))
    begin = F.when(~F.coalesce(goes_on, F.lit(False)), F.col("snapshot_ts"))
    rows = dimension_snapshots(users).join(schedule, "snapshot_ts").withColumn("_begin", begin)
    return (rows.withColumn("valid_from", F.max("_begin").over(by_time))
            .groupBy("user_id", "user_name", "user_age", "valid_from")
            .agg(F.max_by("_next", "snapshot_ts").alias("valid_to"))
            .select("user_id", "user_name", "user_age", "valid_from", "valid_to"))


def version_changes(history: DataFrame, reading: DataFrame) -> DataFrame:
    """Versions that one new reading of the user table opens or ends, to be stored over ``history``.

    They are keyed by user_id and valid_from.  A reading that is already part of the history, or
    older than its last change, changes nothing; so does an empty one, which tells no time.
    """
    taken = reading.agg(F.max("snapshot_ts")).scalar()
    changed = history.agg(F.max(F.greatest("valid_from", "valid_to"))).scalar()
    now = dimension_snapshots(reading).select(*(F.col(c).alias(f"_{c}") for c in ("user_id", "user_name", "user_age")))
    current = history.filter(F.col("valid_to").isNull())
    same = ((F.col("user_id") == F.col("_user_id")) & F.col("user_name").eqNullSafe(F.col("_user_name"))
            & F.col("user_age").eqNullSafe(F.col("_user_age")))
    ended, opened = F.col("_user_id").isNull(), F.col("user_id").isNull()

    def either(c: str):
        return F.when(opened, F.col(f"_{c}")).otherwise(F.col(c)).alias(c)

    return (current.join(now, same, "full").filter((ended | opened) & (taken >= F.coalesce(changed, taken)))
            .select(either("user_id"), either("user_name"), either("user_age"),
                    F.when(opened, taken).otherwise(F.col("valid_from")).alias("valid_from"),
                    F.when(ended, taken).alias("valid_to")))


def user_dimension_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """History of every user's name and age, from all readings of the user table."""
    return dimension_versions(read_table(spark, base_dir, "app_users"))


USER_DIMENSION_HISTORY_SQL = """
WITH s AS (SELECT snapshot_ts, row_number() OVER (ORDER BY snapshot_ts) AS no,
                  lead(snapshot_ts) OVER (ORDER BY snapshot_ts) AS nxt
           FROM (SELECT DISTINCT snapshot_ts FROM app_users)),
u AS (SELECT DISTINCT user_id, user_name, user_age, snapshot_ts, no, nxt FROM app_users JOIN s USING (snapshot_ts)),
g AS (SELECT *, no - row_number() OVER (PARTITION BY user_id, user_name, user_age ORDER BY no) AS run FROM u)
SELECT user_id, user_name, user_age, min(snapshot_ts) AS valid_from, arg_max_null(nxt, no) AS valid_to
FROM g GROUP BY user_id, user_name, user_age, run
"""
