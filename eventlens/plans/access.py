"""Page-access topic: typed rows and day-to-date page views and visitors per minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import epoch_seconds, utc_date, utc_minute_label
from eventlens.operators.aggregates import day_to_date
from eventlens.operators.prefix import blocked_lag, blocked_prefix, time_block
from eventlens.sources.access import access_rows
from eventlens.sources.tables import read_table


def access_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of every well-formed access message (corrupt ones quarantined)."""
    return access_rows(read_table(spark, base_dir, "access_log"))


# Access rows in SQL: complete JSON objects only, canonical names before aliases.
ACCESS_ROWS_SQL = """
SELECT kafka_offset, kafka_ts,
       coalesce(json_extract_string(value, '$.user_id'), json_extract_string(value, '$.userId')) AS user_id,
       json_extract_string(value, '$.client_ip') AS client_ip,
       json_extract_string(value, '$.client_info') AS client_info,
       json_extract_string(value, '$.pagecode') AS pagecode,
       coalesce(try_strptime(coalesce(json_extract_string(value, '$.access_time'),
                                      json_extract_string(value, '$.accessTime')) || '+0000',
                             '%Y-%m-%d %H:%M:%S.%f%z'),
                try_strptime(coalesce(json_extract_string(value, '$.access_time'),
                                      json_extract_string(value, '$.accessTime')) || '+0000',
                             '%Y-%m-%d %H:%M:%S%z')) AS access_time,
       json_extract_string(value, '$.dt') AS dt
FROM (SELECT kafka_offset, kafka_ts, CASE WHEN json_valid(value) THEN value END AS value FROM access_log)
WHERE value IS NOT NULL AND json_type(value) = 'OBJECT'
"""

ACCESS_LOG_INGEST_SQL = ACCESS_ROWS_SQL


def daily_pv_uv(rows: DataFrame) -> DataFrame:
    """Day-to-date views and distinct users at every active UTC minute."""
    timed = rows.filter(F.col("access_time").isNotNull()).select(
        "user_id", epoch_seconds("access_time").alias("_s"))
    labelled = timed.select("user_id", F.date_format(utc_date("_s"), "yyyy-MM-dd").alias("do_date"),
                            utc_minute_label("_s").alias("do_min"))
    return day_to_date(labelled, "do_date", "do_min", "user_id")


def daily_pv_uv_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (date, minute) with traffic: day-to-date page views and unique visitors."""
    return daily_pv_uv(access_log_ingest(spark, base_dir))


DAILY_PV_UV_PER_MINUTE_SQL = f"""
WITH a AS (SELECT user_id, epoch(access_time) AS s FROM ({ACCESS_ROWS_SQL}) WHERE access_time IS NOT NULL),
b AS (SELECT user_id, strftime(DATE '1970-01-01' + CAST(floor(s / 86400) AS INTEGER), '%Y-%m-%d') AS do_date,
             printf('%02d:%02d', CAST(floor((s % 86400) / 3600) AS INTEGER),
                    CAST(floor((s % 3600) / 60) AS INTEGER)) AS do_min FROM a),
k AS (SELECT DISTINCT do_date, do_min FROM b)
SELECT k.do_date, k.do_min,
       (SELECT count(*) FROM b WHERE b.do_date = k.do_date AND b.do_min <= k.do_min) AS pv,
       (SELECT count(DISTINCT user_id) FROM b WHERE b.do_date = k.do_date AND b.do_min <= k.do_min) AS uv
FROM k
"""


def access_log_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of the access ingest: messages that are not complete JSON objects."""
    from eventlens.sources.access import access_corrupt
    return access_corrupt(read_table(spark, base_dir, "access_log"))


ACCESS_LOG_QUARANTINE_SQL = """
SELECT kafka_offset, kafka_ts, value AS raw_value FROM access_log
WHERE NOT CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
"""


# Rows exactly 30 minutes apart belong to one visit.
VISIT_GAP = "30 minutes"


def visits(rows: DataFrame, gap: str = VISIT_GAP) -> DataFrame:
    """Visits per user: rows that follow each other within ``gap``, with entry and exit page."""
    known = rows.filter(F.col("user_id").isNotNull() & F.col("access_time").isNotNull())
    order = F.struct("access_time", "kafka_offset")
    return (known.groupBy("user_id", F.session_window("access_time", gap))
            .agg(F.min("access_time").alias("visit_start"), F.max("access_time").alias("visit_end"),
                 F.count(F.lit(1)).alias("pages"), F.min_by("pagecode", order).alias("entry_page"),
                 F.max_by("pagecode", order).alias("exit_page")).drop("session_window"))


def visit_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every visit of every user, from the page-access topic."""
    return visits(access_log_ingest(spark, base_dir))


VISIT_SESSIONS_SQL = f"""
WITH a AS (SELECT user_id, access_time, kafka_offset, pagecode FROM ({ACCESS_ROWS_SQL})
           WHERE user_id IS NOT NULL AND access_time IS NOT NULL),
f AS (SELECT *, CASE WHEN access_time - lag(access_time) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
      FROM a WINDOW w AS (PARTITION BY user_id ORDER BY access_time, kafka_offset)),
v AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY access_time, kafka_offset
                               ROWS UNBOUNDED PRECEDING) AS visit FROM f)
SELECT user_id, min(access_time) AS visit_start, max(access_time) AS visit_end, count(*) AS pages,
       first(pagecode ORDER BY access_time, kafka_offset) AS entry_page,
       last(pagecode ORDER BY access_time, kafka_offset) AS exit_page
FROM v GROUP BY user_id, visit
"""


FLOW_BLOCK_S = 3_600


def page_moves(rows: DataFrame, gap: str = VISIT_GAP) -> DataFrame:
    """How often visitors go from each page to each other one, or leave (a null ``to_page``).

    Every access counts as leaving its page, until the next access of the visit turns that into a
    move; so looking back is enough.  Users are scanned in blocks of time, which spreads a user with very many rows.
    """
    seen = (rows.filter(F.col("user_id").isNotNull() & F.col("access_time").isNotNull())
            .groupBy("user_id", "access_time", "pagecode").agg(F.min("kafka_offset").alias("kafka_offset")))
    user, order = ["user_id"], ["access_time", "kafka_offset"]
    block = time_block(F.unix_seconds("access_time"), FLOW_BLOCK_S)
    timed = blocked_lag(seen, user, order, block, "access_time", "_before")
    goes_on = F.col("access_time") <= F.col("_before") + F.expr(f"INTERVAL {gap}")
    begin = F.when(~F.coalesce(goes_on, F.lit(False)), F.col("access_time"))
    placed = blocked_prefix(timed, user, order, block, begin, "max", "visit")
    pages = placed.filter(F.col("pagecode").isNotNull()).withColumn("_here", F.struct("pagecode", "visit"))
    came = blocked_lag(pages, user, order, block, "_here", "_from")

    def move(start, end, n):
        return F.struct(start.alias("from_page"), end.alias("to_page"), n.alias("n"))

    same, away = F.col("_from.visit") == F.col("visit"), F.lit(None).cast("string")
    moves = (came.select(F.inline(F.array(
        move(F.col("pagecode"), away, F.lit(1)), move(F.col("_from.pagecode"), F.col("pagecode"), F.when(same, 1)),
        move(F.col("_from.pagecode"), away, F.when(same, -1))))).filter(F.col("n").isNotNull())
        .groupBy("from_page", "to_page").agg(F.sum("n").alias("moves")).filter(F.col("moves") > 0))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_page")))


def page_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where visitors go from each page and where they leave, from the page-access topic."""
    return page_moves(access_log_ingest(spark, base_dir))


PAGE_FLOW_SQL = f"""
WITH a AS (SELECT user_id, access_time, pagecode, min(kafka_offset) AS o FROM ({ACCESS_ROWS_SQL})
           WHERE user_id IS NOT NULL AND access_time IS NOT NULL GROUP BY ALL),
f AS (SELECT *, CASE WHEN access_time - lag(access_time) OVER (PARTITION BY user_id ORDER BY access_time, o)
                          <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new FROM a),
v AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY access_time, o ROWS UNBOUNDED PRECEDING) AS visit FROM f),
m AS (SELECT pagecode AS from_page, lead(pagecode) OVER (PARTITION BY user_id, visit ORDER BY access_time, o) AS to_page
      FROM v WHERE pagecode IS NOT NULL)
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM m GROUP BY 1, 2
"""
