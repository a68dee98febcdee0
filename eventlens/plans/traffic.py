"""Traffic metrics from the raw behaviour log: page views, visitors, hot items.

A page view is a behaviour row whose ``behavior`` is exactly ``'pv'`` (case and
surrounding spaces matter).  Event time is ``ts_s`` (epoch seconds, UTC);
arrival order is ``(ingest_ms, log_offset)``.  Each job is a function of
``(spark, base_dir)`` returning a DataFrame; the ``*_SQL`` constants state the
same results in plain SQL over tables registered under their names.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import floor_to, seconds_ts
from eventlens.operators.aggregates import (approx_distinct, count_by,
                                            distinct_count, salted_count, user_hash_position)
from eventlens.operators.lateness import tag_late
from eventlens.operators.prefix import blocked_prefix, running_distinct, time_block
from eventlens.operators.ranking import top_n
from eventlens.operators.revisions import (arrival_panes, arrival_progress, ranking_revisions,
                                           with_arrival_batch)
from eventlens.operators.sketches import rolling_estimates, visitor_sketches
from eventlens.operators.windows import sliding_count, window_count
from eventlens.session import checkpoint_dir
from eventlens.sources.ingest import behavior_rows
from eventlens.sources.tables import read_table

HOUR = 3600
SLIDE = 300
# Arrival-time block width for per-record running outputs: one minute of
# arrivals per block keeps any key's block small at full scale.
ARRIVAL_BLOCK_MS = 60_000



def is_pv():
    """Page-view predicate: behaviour exactly 'pv'."""
    return F.col("behavior") == "pv"


def page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "behavior_log").filter(is_pv())


def hot_items(views: DataFrame, size: int = HOUR, slide: int = SLIDE, n: int = 3) -> DataFrame:
    """Top ``n`` items by views in every sliding window: window_end_ms, item_id, views, rnk."""
    counts = sliding_count(views, ["item_id"], "ts_s", size, slide, out="views", best=n)
    ranked = top_n(counts, ["_we"], [F.col("views").desc(), F.col("item_id").asc()], n)
    return ranked.select((F.col("_we") * 1000).alias("window_end_ms"), "item_id",
                         F.col("views").cast("long").alias("views"), "rnk")


def hot_items_top3(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most viewed items per sliding hour (5-minute slide)."""
    return hot_items(page_views(spark, base_dir).select("item_id", "ts_s"))


HOT_ITEMS_TOP3_SQL = """
WITH c AS (
  SELECT (ts_s // 300 + i) * 300 * 1000 AS window_end_ms, item_id, count(*) AS views
  FROM behavior_log, range(1, 13) r(i) WHERE behavior = 'pv' GROUP BY 1, 2)
SELECT window_end_ms, item_id, views, rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, item_id) AS rnk
  FROM c) WHERE rnk <= 3
"""


def hot_items_top3_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revised top three of sliding hours that had closed when late rows changed them.

    Rows arrive in five-minute batches; every revision gives the whole new ranking.
    """
    log = with_arrival_batch(read_table(spark, base_dir, "behavior_log"))
    return ranking_revisions(arrival_panes(log), arrival_progress(log))


HOT_ITEMS_TOP3_REVISIONS_SQL = """
WITH l AS (SELECT behavior, item_id, ts_s, ingest_ms // 300000 AS b FROM behavior_log),
m AS (SELECT b, max(max(ts_s)) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM l GROUP BY b),
d AS (SELECT b, (ts_s // 300 + i) * 300 AS w, item_id, count(*) AS n
      FROM l, range(1, 13) r(i) WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT DISTINCT b, w FROM d JOIN m USING (b) WHERE w <= seen - 5),
v AS (SELECT c.b, c.w, item_id, sum(n) AS views, sum(n) FILTER (d.b < c.b) AS old
      FROM c JOIN d ON d.w = c.w AND d.b <= c.b GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY b, w ORDER BY views DESC, item_id) AS rnk,
             row_number() OVER (PARTITION BY b, w ORDER BY old DESC NULLS LAST, item_id) AS old_rnk FROM v)
SELECT (b + 1) * 300000 AS batch_end_ms, w * 1000 AS window_end_ms, item_id, views::BIGINT AS views, rnk
FROM r WHERE rnk <= 3 AND (b, w) IN (
  SELECT (b, w) FROM r WHERE rnk <= 3 AND (old IS NULL OR old <> views OR old_rnk <> rnk))
"""


def item_window_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per item in every sliding hour with a five-minute slide."""
    counts = sliding_count(page_views(spark, base_dir).select("item_id", "ts_s"),
                           ["item_id"], "ts_s", HOUR, SLIDE, out="views")
    return counts.select("item_id", seconds_ts(F.col("_we") - HOUR).alias("window_start"),
                         seconds_ts("_we").alias("window_end"), F.col("views").cast("long"))


ITEM_WINDOW_VIEWS_SQL = """
SELECT item_id, to_timestamp((ts_s // 300 + i) * 300 - 3600) AS window_start,
       to_timestamp((ts_s // 300 + i) * 300) AS window_end, count(*) AS views
FROM behavior_log, range(1, 13) r(i) WHERE behavior = 'pv' GROUP BY ALL
"""


def _hourly(df: DataFrame, col: str, alias: str) -> DataFrame:
    return df.select(seconds_ts(col).alias("window_start"),
                     seconds_ts(F.col(col) + HOUR).alias("window_end"), alias)


def hourly_page_views(spark: SparkSession, base_dir: str, salts: int = 8) -> DataFrame:
    """Page views per event-time hour, counted in two salted stages."""
    views = page_views(spark, base_dir).select(hour_of("ts_s"), "log_offset")
    counts = salted_count(views, ["_h"], "log_offset", salts, out="pv")
    return _hourly(counts, "_h", "pv")


def hour_of(seconds: str):
    return floor_to(seconds, HOUR).alias("_h")


HOURLY_PAGE_VIEWS_SQL = """
SELECT to_timestamp(ts_s // 3600 * 3600) AS window_start,
       to_timestamp(ts_s // 3600 * 3600 + 3600) AS window_end, count(*) AS pv
FROM behavior_log WHERE behavior = 'pv' GROUP BY ALL
"""


def hourly_page_views_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every page view (arrival order), its hour's running page-view total."""
    views = page_views(spark, base_dir).select("log_offset", "ingest_ms", hour_of("ts_s"))
    scanned = blocked_prefix(views, ["_h"], ["ingest_ms", "log_offset"],
                             time_block("ingest_ms", ARRIVAL_BLOCK_MS), F.lit(1).cast("long"),
                             "sum", "pv_so_far")
    return scanned.select("log_offset", seconds_ts("_h").alias("window_start"),
                          F.col("pv_so_far").cast("long"))


HOURLY_PAGE_VIEWS_RUNNING_SQL = """
SELECT log_offset, to_timestamp(ts_s // 3600 * 3600) AS window_start,
       count(*) OVER (PARTITION BY ts_s // 3600 ORDER BY ingest_ms, log_offset
                      ROWS UNBOUNDED PRECEDING) AS pv_so_far
FROM behavior_log WHERE behavior = 'pv'
"""


def hourly_traffic_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly page views and distinct visitors in one report."""
    views = page_views(spark, base_dir).select(hour_of("ts_s"), "user_id")
    agg = views.groupBy("_h").agg(F.count(F.lit(1)).alias("pv"),
                                  F.count_distinct("user_id").alias("uv"))
    return agg.select(seconds_ts("_h").alias("window_start"),
                      seconds_ts(F.col("_h") + HOUR).alias("window_end"), "pv", "uv")


HOURLY_TRAFFIC_SUMMARY_SQL = """
SELECT to_timestamp(ts_s // 3600 * 3600) AS window_start,
       to_timestamp(ts_s // 3600 * 3600 + 3600) AS window_end,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM behavior_log WHERE behavior = 'pv' GROUP BY ALL
"""


def total_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users with at least one page view over the whole log."""
    views = page_views(spark, base_dir).select("user_id")
    return views.agg(F.count_distinct("user_id").alias("uv"))


TOTAL_UNIQUE_VISITORS_SQL = """
SELECT count(DISTINCT user_id) AS uv FROM behavior_log WHERE behavior = 'pv'
"""


def running_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every page view (arrival order), distinct users seen so far."""
    views = page_views(spark, base_dir).select("log_offset", "user_id", "ingest_ms")
    return running_distinct(views, [], "user_id", ["ingest_ms", "log_offset"], ARRIVAL_BLOCK_MS, "uv_so_far").select(
        "log_offset", "user_id", "uv_so_far")


RUNNING_UNIQUE_VISITORS_SQL = """
WITH pv AS (SELECT log_offset, user_id, ingest_ms FROM behavior_log WHERE behavior = 'pv'),
f AS (SELECT *, CASE WHEN user_id IS NOT NULL AND row_number() OVER (
        PARTITION BY user_id ORDER BY ingest_ms, log_offset) = 1 THEN 1 ELSE 0 END AS first
      FROM pv)
SELECT log_offset, user_id,
       CAST(sum(first) OVER (ORDER BY ingest_ms, log_offset ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS uv_so_far
FROM f
"""


def unique_visitors_by_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per behaviour value as stored."""
    log = read_table(spark, base_dir, "behavior_log").select("behavior", "user_id")
    return distinct_count(log.filter(F.col("behavior").isNotNull()), ["behavior"], "user_id")


UNIQUE_VISITORS_BY_BEHAVIOR_SQL = """
SELECT behavior, count(DISTINCT user_id) AS uv FROM behavior_log
WHERE behavior IS NOT NULL GROUP BY behavior
"""


def _viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    return (page_views(spark, base_dir).filter(F.col("user_id").isNotNull())
            .select(hour_of("ts_s"), "user_id", "ingest_ms", "log_offset"))


def hourly_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct viewers per event-time hour."""
    return _hourly(distinct_count(_viewers(spark, base_dir), ["_h"], "user_id"), "_h", "uv")


HOURLY_UNIQUE_VISITORS_SQL = """
SELECT to_timestamp(ts_s // 3600 * 3600) AS window_start,
       to_timestamp(ts_s // 3600 * 3600 + 3600) AS window_end, count(DISTINCT user_id) AS uv
FROM behavior_log WHERE behavior = 'pv' AND user_id IS NOT NULL GROUP BY ALL
"""


def hourly_unique_visitors_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct viewers per hour with a fixed-size sketch per hour."""
    return _hourly(approx_distinct(_viewers(spark, base_dir), ["_h"], "user_id"), "_h", "uv_est")


def hourly_unique_visitors_hashed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct 31-bit user-id hash positions per hour (the set bits of an hourly bitmap).

    Users are far fewer than the 2^31 positions, so the positions are counted
    exactly as distinct values; each distinct (hour, user) is hashed once.
    """
    viewers = _viewers(spark, base_dir).select("_h", "user_id").distinct()
    positions = viewers.select("_h", user_hash_position("user_id").alias("_pos"))
    return _hourly(distinct_count(positions, ["_h"], "_pos", "uv_bits"), "_h", "uv_bits")


# Hash of the decimal user id: from 0, h = ((h + code(c)) * 31) mod 2^31 per character.
USER_HASH_SQL = ("list_reduce(list_prepend(0::BIGINT, list_transform("
                 "string_split(CAST(user_id AS VARCHAR), ''), lambda c: ascii(c)::BIGINT)), "
                 "lambda h, c: ((h + c) * 31) % 2147483648)")

HOURLY_UNIQUE_VISITORS_HASHED_SQL = f"""
SELECT to_timestamp(ts_s // 3600 * 3600) AS window_start,
       to_timestamp(ts_s // 3600 * 3600 + 3600) AS window_end,
       count(DISTINCT {USER_HASH_SQL}) AS uv_bits
FROM behavior_log WHERE behavior = 'pv' AND user_id IS NOT NULL GROUP BY ALL
"""


def hourly_unique_visitors_hashed_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every page view with a user (arrival order), its hour's distinct hash positions so far."""
    viewers = _viewers(spark, base_dir).withColumn("_pos", user_hash_position("user_id"))
    return running_distinct(viewers, ["_h"], "_pos", ["ingest_ms", "log_offset"], ARRIVAL_BLOCK_MS, "uv_bits_so_far").select(
        "log_offset", seconds_ts("_h").alias("window_start"), "uv_bits_so_far")


HOURLY_UNIQUE_VISITORS_HASHED_RUNNING_SQL = f"""
WITH v AS (SELECT log_offset, ingest_ms, ts_s // 3600 * 3600 AS h, {USER_HASH_SQL} AS pos
           FROM behavior_log WHERE behavior = 'pv' AND user_id IS NOT NULL),
f AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY h, pos ORDER BY ingest_ms, log_offset) = 1
                THEN 1 ELSE 0 END AS first FROM v)
SELECT log_offset, to_timestamp(h) AS window_start,
       CAST(sum(first) OVER (PARTITION BY h ORDER BY ingest_ms, log_offset
                             ROWS UNBOUNDED PRECEDING) AS BIGINT) AS uv_bits_so_far
FROM f
"""

ARRIVAL_WINDOW_MS = 5000


def behavior_arrival_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per behaviour value in each five-second window of arrival time."""
    log = read_table(spark, base_dir, "behavior_log").select("behavior", "ingest_ms")
    return window_count(log.filter(F.col("behavior").isNotNull()), ["behavior"], "ingest_ms",
                        ARRIVAL_WINDOW_MS, unit="ms")


BEHAVIOR_ARRIVAL_WINDOW_COUNTS_SQL = """
SELECT behavior, to_timestamp(ingest_ms // 5000 * 5) AS window_start,
       to_timestamp(ingest_ms // 5000 * 5 + 5) AS window_end, count(*) AS n
FROM behavior_log WHERE behavior IS NOT NULL GROUP BY ALL
"""


def arrival_window_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows per five-second window of arrival time."""
    log = read_table(spark, base_dir, "behavior_log").select("ingest_ms")
    return window_count(log, [], "ingest_ms", ARRIVAL_WINDOW_MS, unit="ms")


ARRIVAL_WINDOW_TOTALS_SQL = """
SELECT to_timestamp(ingest_ms // 5000 * 5) AS window_start,
       to_timestamp(ingest_ms // 5000 * 5 + 5) AS window_end, count(*) AS n
FROM behavior_log GROUP BY ALL
"""

LATE_DELAY_S = 5


def late_page_views(log: DataFrame, delay: int = LATE_DELAY_S) -> DataFrame:
    """Every behaviour row tagged late or on time against the watermark of earlier arrivals."""
    rows = log.select("log_offset", "ts_s", "ingest_ms", "behavior")
    return tag_late(rows, ["ingest_ms", "log_offset"], "ts_s", floor_to("ts_s", HOUR) + HOUR,
                    delay)


def late_page_view_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page view marked late when its hour had closed on arrival (5 s tolerance)."""
    tagged = late_page_views(read_table(spark, base_dir, "behavior_log"))
    return tagged.filter(is_pv()).select("log_offset", "ts_s", "is_late")


def on_time_hourly_page_views(tagged: DataFrame) -> DataFrame:
    """Main output of late routing: on-time page views per hour."""
    on_time = tagged.filter(is_pv() & ~F.col("is_late")).select(hour_of("ts_s"))
    return _hourly(count_by(on_time, ["_h"], "pv"), "_h", "pv")


LATE_PAGE_VIEW_ROUTING_SQL = """
WITH o AS (SELECT log_offset, ts_s, behavior,
                  max(ts_s) OVER (ORDER BY ingest_ms, log_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM behavior_log)
SELECT log_offset, ts_s, coalesce(ts_s // 3600 * 3600 + 3600 <= m - 5, false) AS is_late
FROM o WHERE behavior = 'pv'
"""


def behavior_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed behaviour rows with every required field, dated for partitioning."""
    return behavior_rows(read_table(spark, base_dir, "behavior_log"))


BEHAVIOR_LOG_INGEST_SQL = """
SELECT log_offset, user_id, item_id, category_id, behavior, ts_s, ingest_ms,
       DATE '1970-01-01' + CAST(floor(ts_s / 86400) AS INTEGER) AS event_date
FROM behavior_log
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
  AND behavior IS NOT NULL AND ts_s IS NOT NULL
"""

SHARD_BITS = 40


def shard_of(offset: str):
    return F.shiftright(F.col(offset), SHARD_BITS).alias("shard")


def log_record_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows read per log shard (the offset bits above 2^40)."""
    log = read_table(spark, base_dir, "behavior_log").select(shard_of("log_offset"))
    return count_by(log, ["shard"])


LOG_RECORD_COUNT_SQL = """
SELECT log_offset >> 40 AS shard, count(*) AS n FROM behavior_log GROUP BY 1
"""


def on_time_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main output of late routing: page views per hour that arrived before their hour closed."""
    return on_time_hourly_page_views(late_page_views(read_table(spark, base_dir, "behavior_log")))


ON_TIME_PAGE_VIEWS_SQL = f"""
SELECT to_timestamp(l.ts_s // 3600 * 3600) AS window_start,
       to_timestamp(l.ts_s // 3600 * 3600 + 3600) AS window_end, count(*) AS pv
FROM ({LATE_PAGE_VIEW_ROUTING_SQL}) l WHERE NOT l.is_late GROUP BY ALL
"""


def behavior_quarantine_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of the behaviour ingest: rows missing a required field, with that field."""
    from eventlens.sources.ingest import behavior_quarantine
    return behavior_quarantine(read_table(spark, base_dir, "behavior_log"))


BEHAVIOR_QUARANTINE_ROWS_SQL = """
SELECT *, CASE WHEN user_id IS NULL THEN 'user_id' WHEN item_id IS NULL THEN 'item_id'
               WHEN category_id IS NULL THEN 'category_id' WHEN behavior IS NULL THEN 'behavior'
               ELSE 'ts_s' END AS missing_field
FROM behavior_log
WHERE user_id IS NULL OR item_id IS NULL OR category_id IS NULL OR behavior IS NULL OR ts_s IS NULL
"""


def rolling_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated visitors of the last 24 hours and 7 days at every hour with traffic.

    The log is read once to store its hourly summaries; the result comes from those alone.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/visitor_sketches/{uuid.uuid4().hex}"
    visitor_sketches(read_table(spark, base_dir, "behavior_log")).write.parquet(path)
    return rolling_estimates(spark.read.parquet(path))


EVENT_KEY = ["user_id", "item_id", "category_id", "behavior", "ts_s"]


def clean_events(log: DataFrame) -> DataFrame:
    """Complete behaviour rows with their names cleaned: no outer spaces, A to Z in lower case."""
    name = F.translate(F.trim("behavior"), string.ascii_uppercase, string.ascii_lowercase)
    return behavior_rows(log).withColumn("behavior", name)


def first_arrivals(events: DataFrame) -> DataFrame:
    """Each event once, with the offset and time of its first arrival; re-sent rows go.

    Rows shrink to one per event and task before the shuffle, so an event sent very often is no burden.
    """
    first = F.min(F.struct("ingest_ms", "log_offset")).alias("_first")
    return events.groupBy(*EVENT_KEY, "event_date").agg(first).select(
        "_first.log_offset", *EVENT_KEY, "_first.ingest_ms", "event_date")


def distinct_behavior_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every behaviour event once, however often and late it was sent again."""
    return first_arrivals(clean_events(read_table(spark, base_dir, "behavior_log")))


DISTINCT_BEHAVIOR_EVENTS_SQL = """
WITH e AS (SELECT log_offset, user_id, item_id, category_id,
                  translate(trim(behavior, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS behavior,
                  ts_s, ingest_ms
           FROM behavior_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
                             AND behavior IS NOT NULL AND ts_s IS NOT NULL)
SELECT *, DATE '1970-01-01' + CAST(floor(ts_s / 86400) AS INTEGER) AS event_date FROM e
QUALIFY row_number() OVER (PARTITION BY user_id, item_id, category_id, behavior, ts_s ORDER BY ingest_ms, log_offset) = 1
"""
