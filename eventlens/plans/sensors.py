"""Water-level sensor jobs: typed readings, maxima, windows, alerts and follow-ups.

All sensor jobs read the valid readings of :func:`sensor_feed_ingest`.  Arrival
order is ``(ingest_ms, line_no)``; event time is ``ts_ms`` (epoch ms, UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import floor_to
from eventlens.operators.lateness import tag_late
from eventlens.operators.prefix import blocked_lag, blocked_prefix, time_block
from eventlens.operators.ranking import top_values
from eventlens.operators.timers import deadlines, first_deadline, rising_alerts, running_top_values
from eventlens.operators.windows import window_collect, window_count
from eventlens.sources.sensors import sensor_readings
from eventlens.sources.tables import read_table

WINDOW_MS = 5000
HOLD_MS = 5000
FOLLOW_UP_MS = 5000
HIGH_LEVEL = 20
JUMP = 10
LATE_DELAY_MS = 3000
ARRIVAL_BLOCK_MS = 60_000
# Blocks of the top values so far: an hour of arrivals per (sensor, block).
SCAN_BLOCK_MS = 3_600_000

# Valid readings in SQL: exactly three comma-separated fields which, trimmed of
# spaces and tabs, are a non-empty id, a 1-18 digit and a 1-9 digit integer.
READINGS_SQL = r"""
SELECT line_no, ingest_ms, sid AS sensor_id, CAST(t AS BIGINT) AS ts_ms, CAST(v AS INTEGER) AS vc,
       to_timestamp(CAST(t AS BIGINT) // 1000) + to_milliseconds(CAST(t AS BIGINT) % 1000) AS ts
FROM (SELECT line_no, ingest_ms, len(string_split(value, ',')) AS nf,
             regexp_replace(string_split(value, ',')[1], '^[ \t]+|[ \t]+$', '', 'g') AS sid,
             regexp_replace(string_split(value, ',')[2], '^[ \t]+|[ \t]+$', '', 'g') AS t,
             regexp_replace(string_split(value, ',')[3], '^[ \t]+|[ \t]+$', '', 'g') AS v
      FROM sensor_lines)
WHERE nf = 3 AND sid <> '' AND regexp_full_match(t, '-?[0-9]{1,18}')
  AND regexp_full_match(v, '-?[0-9]{1,9}')
"""


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensor_readings(read_table(spark, base_dir, "sensor_lines"))


def sensor_feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings from the raw line feed (invalid lines go to quarantine)."""
    return readings(spark, base_dir)


SENSOR_FEED_INGEST_SQL = READINGS_SQL


def sensor_max_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the reading with the highest level; the latest arrival wins ties."""
    r = readings(spark, base_dir)
    best = r.groupBy("sensor_id").agg(F.max_by(
        F.struct("line_no", "ts_ms", "vc"), F.struct("vc", "ingest_ms", "line_no")).alias("b"))
    return best.select("sensor_id", "b.line_no", "b.ts_ms", "b.vc")


SENSOR_MAX_LEVEL_SQL = f"""
SELECT sensor_id, line_no, ts_ms, vc FROM ({READINGS_SQL})
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY vc DESC, ingest_ms DESC, line_no DESC) = 1
"""


def running_max_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every reading, the sensor's best reading so far (highest level, latest among ties)."""
    r = readings(spark, base_dir)
    best = F.struct("vc", "ingest_ms", "line_no", "ts_ms")
    scanned = blocked_prefix(r, ["sensor_id"], ["ingest_ms", "line_no"],
                             time_block("ingest_ms", ARRIVAL_BLOCK_MS), best, "max", "_best")
    return scanned.select("line_no", "sensor_id", F.col("_best.line_no").alias("best_line_no"),
                          F.col("_best.ts_ms").alias("best_ts_ms"), F.col("_best.vc").alias("best_vc"))


RUNNING_MAX_LEVEL_SQL = f"""
SELECT line_no, sensor_id, b.l AS best_line_no, b.t AS best_ts_ms, b.v AS best_vc FROM (
  SELECT line_no, sensor_id,
         max({{'v': vc, 'i': ingest_ms, 'l': line_no, 't': ts_ms}}) OVER (
           PARTITION BY sensor_id ORDER BY ingest_ms, line_no ROWS UNBOUNDED PRECEDING) AS b
  FROM ({READINGS_SQL}))
"""


def level_jump_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose level differs by at least 10 from the sensor's previous one (first vs 0)."""
    r = readings(spark, base_dir).select("line_no", "sensor_id", "ts_ms", "vc", "ingest_ms")
    lagged = blocked_lag(r, ["sensor_id"], ["ingest_ms", "line_no"],
                         time_block("ingest_ms", ARRIVAL_BLOCK_MS), "vc", "prev_vc", default=0)
    return (lagged.filter(F.abs(F.col("vc") - F.col("prev_vc")) >= JUMP)
            .select("line_no", "sensor_id", "ts_ms", "vc", F.col("prev_vc").cast("int")))


LEVEL_JUMP_ALERTS_SQL = f"""
SELECT line_no, sensor_id, ts_ms, vc, prev_vc FROM (
  SELECT *, lag(vc, 1, 0) OVER (PARTITION BY sensor_id ORDER BY ingest_ms, line_no) AS prev_vc
  FROM ({READINGS_SQL})) WHERE abs(vc - prev_vc) >= 10
"""


def top3_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three highest levels per sensor, descending, repeats kept."""
    return top_values(readings(spark, base_dir), ["sensor_id"], "vc", 3, "top_vc")


TOP3_LEVELS_SQL = f"""
SELECT sensor_id, list_slice(list_reverse_sort(list(vc)), 1, 3) AS top_vc
FROM ({READINGS_SQL}) GROUP BY sensor_id
"""


def top3_levels_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every reading, the sensor's three highest levels so far."""
    r = readings(spark, base_dir)
    return running_top_values(r, "sensor_id", ["ingest_ms", "line_no"], "line_no", "vc", 3, "top_vc",
                              block=SCAN_BLOCK_MS)


TOP3_LEVELS_HISTORY_SQL = f"""
SELECT line_no, sensor_id,
       list_slice(list_reverse_sort(list(vc) OVER (PARTITION BY sensor_id ORDER BY ingest_ms, line_no
                                                   ROWS UNBOUNDED PRECEDING)), 1, 3) AS top_vc
FROM ({READINGS_SQL})
"""


def sensor_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor and five-second event-time window."""
    return window_count(readings(spark, base_dir), ["sensor_id"], "ts_ms", WINDOW_MS, unit="ms")


def _window_sql(ms: str) -> str:
    return (f"to_timestamp({ms} // 5000 * 5) AS window_start, "
            f"to_timestamp({ms} // 5000 * 5 + 5) AS window_end")


SENSOR_WINDOW_COUNTS_SQL = f"""
SELECT sensor_id, {_window_sql('ts_ms')}, count(*) AS n FROM ({READINGS_SQL}) GROUP BY ALL
"""


def sensor_window_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event times of each sensor's readings per five-second window, in arrival order."""
    return window_collect(readings(spark, base_dir), ["sensor_id"], "ts_ms", WINDOW_MS, "ts_ms",
                          ["ingest_ms", "line_no"], unit="ms", out="ts_list")


SENSOR_WINDOW_TIMESTAMPS_SQL = f"""
SELECT sensor_id, {_window_sql('ts_ms')}, list(ts_ms ORDER BY ingest_ms, line_no) AS ts_list
FROM ({READINGS_SQL}) GROUP BY ALL
"""


def tagged_readings(r: DataFrame) -> DataFrame:
    """Readings marked late when their window had closed on arrival (3 s tolerance)."""
    return tag_late(r, ["ingest_ms", "line_no"], "ts_ms", floor_to("ts_ms", WINDOW_MS) + WINDOW_MS,
                    LATE_DELAY_MS)


def late_reading_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading with its late flag."""
    return tagged_readings(readings(spark, base_dir)).select("line_no", "sensor_id", "ts_ms", "is_late")


def on_time_window_counts(tagged: DataFrame) -> DataFrame:
    """Main output of late routing: on-time readings per sensor and window."""
    return window_count(tagged.filter(~F.col("is_late")), ["sensor_id"], "ts_ms", WINDOW_MS, unit="ms")


LATE_READING_ROUTING_SQL = f"""
SELECT line_no, sensor_id, ts_ms,
       coalesce(ts_ms // 5000 * 5000 + 5000 <= max(ts_ms) OVER (
         ORDER BY ingest_ms, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000,
         false) AS is_late
FROM ({READINGS_SQL})
"""


def high_level_window_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and five-second window: readings, and how many are above level 20."""
    r = readings(spark, base_dir)
    return window_count(r, ["sensor_id"], "ts_ms", WINDOW_MS, unit="ms",
                        extra={"high_n": F.count_if(F.col("vc") > HIGH_LEVEL)})


def high_level_alerts(r: DataFrame) -> DataFrame:
    """Alert output: every reading above level 20 with its sensor, time, level and window."""
    start = floor_to("ts_ms", WINDOW_MS)
    return r.filter(F.col("vc") > HIGH_LEVEL).select(
        "sensor_id", "ts_ms", "vc", F.timestamp_millis(start).alias("window_start"),
        F.timestamp_millis(start + WINDOW_MS).alias("window_end"))


HIGH_LEVEL_WINDOW_ALERTS_SQL = f"""
SELECT sensor_id, {_window_sql('ts_ms')}, count(*) AS n, count(*) FILTER (WHERE vc > 20) AS high_n
FROM ({READINGS_SQL}) GROUP BY ALL
"""


def rising_level_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts when a level does not drop below its watch's starting level for five seconds."""
    return rising_alerts(readings(spark, base_dir), "sensor_id", "ts_ms", "vc", "line_no",
                         HOLD_MS, mode="baseline", out="alert_ts_ms")


def rising_level_alerts_previous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts when a level keeps from falling for five seconds after a non-falling reading."""
    return rising_alerts(readings(spark, base_dir), "sensor_id", "ts_ms", "vc", "line_no",
                         HOLD_MS, mode="previous", out="alert_ts_ms")


def reading_followups(spark: SparkSession, base_dir: str) -> DataFrame:
    """One follow-up per sensor and distinct due time (event time + 5 s)."""
    return deadlines(readings(spark, base_dir), ["sensor_id"], "ts_ms", FOLLOW_UP_MS, "due_ts_ms")


READING_FOLLOWUPS_SQL = f"""
SELECT DISTINCT sensor_id, ts_ms + 5000 AS due_ts_ms FROM ({READINGS_SQL})
"""


def first_reading_followup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One follow-up per sensor, five seconds after its earliest reading."""
    return first_deadline(readings(spark, base_dir), ["sensor_id"], "ts_ms", FOLLOW_UP_MS, "due_ts_ms")


FIRST_READING_FOLLOWUP_SQL = f"""
SELECT sensor_id, min(ts_ms) + 5000 AS due_ts_ms FROM ({READINGS_SQL}) GROUP BY 1
"""


def arrival_followups(spark: SparkSession, base_dir: str) -> DataFrame:
    """One follow-up per sensor and distinct due time on arrival (processing) time + 5 s."""
    return deadlines(readings(spark, base_dir), ["sensor_id"], "ingest_ms", FOLLOW_UP_MS, "due_ms")


ARRIVAL_FOLLOWUPS_SQL = f"""
SELECT DISTINCT sensor_id, ingest_ms + 5000 AS due_ms FROM ({READINGS_SQL})
"""


DELIVERY_BATCH = 500


def delivery_report(r: DataFrame, send=None, batch_size: int = DELIVERY_BATCH) -> DataFrame:
    """Deliver readings in batches with ``send`` and report one acknowledgement per batch."""
    from eventlens.sources.sinks import deliver, discard
    records = r.select("line_no", "sensor_id", "ts_ms", "vc")
    return deliver(records, send or discard, batch_size, key="line_no")


def batched_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Send every reading to the alert service in batches of 500; one row per delivered batch.

    The registered form uses a sender that accepts and drops records, so it
    measures batches and payload; pass a real sender to
    :func:`delivery_report` or use
    :func:`eventlens.streaming.jobs.start_delivery` on a stream.
    """
    return delivery_report(readings(spark, base_dir))


def on_time_reading_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main output of late routing: on-time readings per sensor and five-second window."""
    return on_time_window_counts(tagged_readings(readings(spark, base_dir)))


ON_TIME_READING_COUNTS_SQL = f"""
SELECT sensor_id, {_window_sql('ts_ms')}, count(*) AS n
FROM ({LATE_READING_ROUTING_SQL}) WHERE NOT is_late GROUP BY ALL
"""


def high_level_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert output of the window alerts: every reading above level 20, with its window."""
    return high_level_alerts(readings(spark, base_dir))


HIGH_LEVEL_READINGS_SQL = f"""
SELECT sensor_id, ts_ms, vc, {_window_sql('ts_ms')} FROM ({READINGS_SQL}) WHERE vc > 20
"""


def sensor_feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of the sensor ingest: lines that are not valid readings, with a reason."""
    from eventlens.sources.sensors import sensor_quarantine
    return sensor_quarantine(read_table(spark, base_dir, "sensor_lines"))


def window_corrections(tagged: DataFrame) -> DataFrame:
    """Windows with late readings: the count published on time, the late ones and their sum."""
    start = floor_to("ts_ms", WINDOW_MS)
    counts = (tagged.groupBy("sensor_id", start.alias("_w"))
              .agg(F.count_if(~F.col("is_late")).alias("published_n"), F.count_if("is_late").alias("late_n"),
                   F.count(F.lit(1)).alias("corrected_n")).filter(F.col("late_n") > 0))
    return counts.select("sensor_id", F.timestamp_millis("_w").alias("window_start"),
                         F.timestamp_millis(F.col("_w") + WINDOW_MS).alias("window_end"),
                         "published_n", "late_n", "corrected_n")


def sensor_window_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corrected five-second counts of the sensor windows that late readings belong to."""
    return window_corrections(tagged_readings(readings(spark, base_dir)))


SENSOR_WINDOW_CORRECTIONS_SQL = f"""
SELECT sensor_id, {_window_sql('ts_ms')}, count(*) FILTER (NOT is_late) AS published_n,
       count(*) FILTER (is_late) AS late_n, count(*) AS corrected_n
FROM ({LATE_READING_ROUTING_SQL}) GROUP BY ALL HAVING late_n > 0
"""
