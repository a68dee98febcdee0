"""Price topics: an upsert changelog of product prices and an append topic of lookups.

The changelog is read as a table (last message per product wins, a null price
deletes), written back as keyed upserts, and joined to lookups in the ways a
stream processor offers: processing-time and event-time interval joins, an
unbounded left join, ten-second window co-grouping and as-of version lookup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import epoch_millis, floor_to, utc_date
from eventlens.operators.joins import asof_join, interval_join
from eventlens.operators.prefix import blocked_prefix, time_block
from eventlens.sources.changelog import latest_by_key, upsert_records
from eventlens.sources.sinks import BATCH_COL, earlier_batches, write_keyed_batch
from eventlens.sources.tables import read_table
from eventlens.sources.topics import avro_prices

INTERVAL_MS = 30_000
WINDOW_MS = 10_000
PAIR_COLUMNS = ["id", "l_offset", "l_op_ts", "r_offset", "r_op_ts", "total_price"]


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "price_changelog")


def _lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "price_lookups")


def latest_prices(changes: DataFrame, keep_deletes: bool = False) -> DataFrame:
    last = latest_by_key(changes.select("id", "kafka_offset", "total_price", "op_ts"), ["id"],
                         "kafka_offset", deleted=F.col("total_price").isNull(),
                         keep_deletes=keep_deletes)
    return last.select("id", "total_price", "op_ts", "kafka_offset")


def latest_price_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current price per product: its last message by offset, deleted products left out."""
    return latest_prices(_changes(spark, base_dir))


LATEST_PRICE_BY_KEY_SQL = """
SELECT id, total_price, op_ts, kafka_offset FROM (
  SELECT * FROM price_changelog
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY kafka_offset DESC) = 1)
WHERE total_price IS NOT NULL
"""


def price_upsert_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current price per product as keyed JSON upserts; deleted products as tombstones."""
    last = latest_prices(_changes(spark, base_dir), keep_deletes=True)
    return upsert_records(last, ["id"], ["total_price"], deleted=F.col("total_price").isNull())


PRICE_UPSERT_OUTPUT_SQL = """
SELECT to_json({'id': id}) AS key,
       CASE WHEN total_price IS NULL THEN NULL ELSE to_json({'total_price': total_price}) END AS value
FROM price_changelog QUALIFY row_number() OVER (PARTITION BY id ORDER BY kafka_offset DESC) = 1
"""


def current_avro_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current price per product from the Avro-encoded topic: id, total_price, kafka_offset.

    The last readable message of a product decides; a tombstone deletes it.
    """
    messages = avro_prices(read_table(spark, base_dir, "price_avro_topic")).filter("readable")
    last = latest_by_key(messages.select("id", "total_price", "kafka_offset", "deleted"), ["id"],
                         "kafka_offset", deleted=F.col("deleted"))
    return last.select("id", "total_price", "kafka_offset")


def avro_price_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages of the Avro-encoded topic that cannot be read, with offset and raw bytes."""
    messages = avro_prices(read_table(spark, base_dir, "price_avro_topic"))
    return messages.filter("not readable").select("kafka_offset", "key", "value")


def _pair_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    lookups = _lookups(spark, base_dir).select("id", F.col("kafka_offset").alias("offset"),
                                               "op_ts", "ingest_ts")
    changes = _changes(spark, base_dir).select("id", F.col("kafka_offset").alias("offset"),
                                               "op_ts", "ingest_ts", "total_price")
    return lookups, changes


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select("id", "l_offset", "l_op_ts", "r_offset", "r_op_ts",
                         F.col("r_total_price").alias("total_price"))


def price_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookups paired with changes of the product that arrived up to 30 s earlier."""
    lookups, changes = _pair_inputs(spark, base_dir)
    return _pairs(interval_join(lookups, changes, ["id"], "ingest_ts", "ingest_ts", 0, INTERVAL_MS))


_PAIR_SELECT = """
SELECT l.id, l.kafka_offset AS l_offset, l.op_ts AS l_op_ts, r.kafka_offset AS r_offset,
       r.op_ts AS r_op_ts, r.total_price
FROM price_lookups l {join} price_changelog r ON l.id = r.id {cond}
"""

PRICE_INTERVAL_JOIN_SQL = _PAIR_SELECT.format(
    join="JOIN", cond="AND l.ingest_ts BETWEEN r.ingest_ts AND r.ingest_ts + INTERVAL 30 SECOND")


def price_interval_join_symmetric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookups and changes of a product arriving within 30 s of each other."""
    lookups, changes = _pair_inputs(spark, base_dir)
    return _pairs(interval_join(lookups, changes, ["id"], "ingest_ts", "ingest_ts",
                                -INTERVAL_MS, INTERVAL_MS))


PRICE_INTERVAL_JOIN_SYMMETRIC_SQL = _PAIR_SELECT.format(
    join="JOIN", cond="AND l.ingest_ts BETWEEN r.ingest_ts - INTERVAL 30 SECOND "
                      "AND r.ingest_ts + INTERVAL 30 SECOND")


def price_interval_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every lookup with the changes made up to 30 s before it in event time, or nulls."""
    lookups, changes = _pair_inputs(spark, base_dir)
    return _pairs(interval_join(lookups, changes, ["id"], "op_ts", "op_ts", 0, INTERVAL_MS,
                                how="left"))


PRICE_INTERVAL_LEFT_JOIN_SQL = _PAIR_SELECT.format(
    join="LEFT JOIN", cond="AND l.op_ts BETWEEN r.op_ts AND r.op_ts + INTERVAL 30 SECOND")


def price_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every lookup with every message of its product, whatever the times, or nulls."""
    lookups, changes = _pair_inputs(spark, base_dir)
    l = lookups.select("id", F.col("offset").alias("l_offset"), F.col("op_ts").alias("l_op_ts"))
    r = changes.select("id", F.col("offset").alias("r_offset"), F.col("op_ts").alias("r_op_ts"),
                       "total_price")
    return l.join(r, on="id", how="left").select(*PAIR_COLUMNS)


PRICE_LEFT_JOIN_SQL = _PAIR_SELECT.format(join="LEFT JOIN", cond="")


def price_window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookups co-grouped with changes of their product in the same 10 s arrival window."""
    lookups, changes = _pair_inputs(spark, base_dir)
    l = lookups.select("id", F.col("offset").alias("l_offset"),
                       floor_to(epoch_millis("ingest_ts"), WINDOW_MS).alias("_w"))
    r = changes.select("id", F.col("offset").alias("r_offset"), "total_price",
                       floor_to(epoch_millis("ingest_ts"), WINDOW_MS).alias("_w"))
    return (l.join(r, on=["id", "_w"], how="left")
            .select(F.timestamp_millis("_w").alias("window_start"), "id", "l_offset", "r_offset",
                    "total_price"))


PRICE_WINDOW_JOIN_SQL = """
SELECT to_timestamp(epoch_ms(l.ingest_ts) // 10000 * 10) AS window_start, l.id,
       l.kafka_offset AS l_offset, r.kafka_offset AS r_offset, r.total_price
FROM price_lookups l LEFT JOIN price_changelog r
  ON l.id = r.id AND epoch_ms(l.ingest_ts) // 10000 = epoch_ms(r.ingest_ts) // 10000
"""


def price_asof(lookups: DataFrame, changes: DataFrame) -> DataFrame:
    """Each lookup with the price version of its product in force at its event time."""
    left = lookups.select("id", F.col("kafka_offset").alias("l_offset"), F.col("op_ts").alias("l_op_ts"))
    versions = changes.select("id", "op_ts", "kafka_offset", "total_price")
    joined = asof_join(left, versions, ["id"], "l_op_ts", "op_ts", "kafka_offset")
    return joined.select("l_offset", "id", "l_op_ts", F.col("v_total_price").alias("total_price"),
                         F.when(F.col("v_total_price").isNotNull(), F.col("v_op_ts"))
                         .alias("version_op_ts"),
                         F.col("v_kafka_offset").alias("version_offset"))


def price_asof_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attach to each lookup the price version in force at its event time."""
    return price_asof(_lookups(spark, base_dir), _changes(spark, base_dir))


PRICE_ASOF_JOIN_SQL = """
SELECT l.kafka_offset AS l_offset, l.id, l.op_ts AS l_op_ts, v.total_price,
       CASE WHEN v.total_price IS NOT NULL THEN v.op_ts END AS version_op_ts,
       v.kafka_offset AS version_offset
FROM price_lookups l LEFT JOIN LATERAL (
  SELECT * FROM price_changelog c WHERE c.id = l.id AND c.op_ts <= l.op_ts
  ORDER BY c.op_ts DESC, c.kafka_offset DESC LIMIT 1) v ON true
"""


def price_asof_keyed_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product, its latest lookup with the price version in force at that lookup."""
    lookups = _lookups(spark, base_dir).select("id", "kafka_offset", "op_ts")
    latest = latest_by_key(lookups, ["id"], "kafka_offset")
    return price_asof(latest, _changes(spark, base_dir))


PRICE_ASOF_KEYED_VIEW_SQL = f"""
SELECT * FROM ({PRICE_ASOF_JOIN_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY l_offset DESC) = 1
"""


def copy_lookups(spark: SparkSession, source: DataFrame, target: str, checkpoint: str,
                 trigger: dict | None = None):
    """Continuously append the lookup topic to ``target``, each source row exactly once."""
    from eventlens.streaming.jobs import start_append
    return start_append(source, target, checkpoint, trigger=trigger)


def table_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the lookup topic into a target table with a restartable stream; return the target.

    The target and the stream's checkpoint live in a fresh folder under the
    session's shared checkpoint directory.  The stream processes everything
    that has arrived and stops; run :func:`copy_lookups` with a processing-time
    trigger for a live copy.
    """
    import uuid

    from eventlens.schemas import PRICE_LOOKUPS
    from eventlens.session import checkpoint_dir
    from eventlens.sources.tables import stream_table

    root = f"{checkpoint_dir(spark).rstrip('/')}/table_copy/{uuid.uuid4().hex}"
    query = copy_lookups(spark, stream_table(spark, base_dir, "price_lookups"), f"{root}/data",
                         f"{root}/checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    return spark.read.schema(PRICE_LOOKUPS).parquet(f"{root}/data")


HISTORY_BLOCK_S = 86_400


def price_periods(changes: DataFrame) -> DataFrame:
    """Every price of a product with the time from which and until which it was in force.

    The end is the nearest later message time, found by a blocked scan, so a product with very many
    changes is spread over tasks.  A null price ends the period before it and has none itself.
    """
    last = (changes.groupBy("id", "op_ts")
            .agg(F.max_by(F.struct("total_price", "kafka_offset"), F.col("kafka_offset")).alias("_m")))
    ended = blocked_prefix(last, ["id"], ["op_ts"], time_block(F.unix_seconds("op_ts"), HISTORY_BLOCK_S),
                           F.col("op_ts"), "min", "valid_to", inclusive=False, descending=True)
    return (ended.select("id", F.col("op_ts").alias("valid_from"), "valid_to", "_m.total_price", "_m.kafka_offset")
            .filter(F.col("total_price").isNotNull()))


def price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's prices with their periods, from the changelog."""
    return price_periods(_changes(spark, base_dir))


PRICE_HISTORY_SQL = """
WITH m AS (SELECT * FROM price_changelog
           QUALIFY row_number() OVER (PARTITION BY id, op_ts ORDER BY kafka_offset DESC) = 1),
h AS (SELECT id, op_ts AS valid_from, lead(op_ts) OVER (PARTITION BY id ORDER BY op_ts) AS valid_to,
             total_price, kafka_offset FROM m)
SELECT * FROM h WHERE total_price IS NOT NULL
"""


def price_snapshots(changes: DataFrame) -> DataFrame:
    """Prices as they stood at the end of every day that has a message.

    Messages shrink to one per product and day first.  Each then stands for all days up to the
    product's next one, taken from the list of days.
    """
    day = utc_date(F.unix_seconds("ingest_ts"))
    message = F.struct("kafka_offset", "total_price")
    daily = changes.groupBy("id", day.alias("_day")).agg(F.max(message).alias("_m"))
    days = daily.agg(F.sort_array(F.collect_set("_day"))).scalar()
    by_day = Window.partitionBy("id").orderBy("_day")
    held = daily.select("id", F.col("_day"), F.max("_m").over(by_day).alias("_m"), F.lead("_day").over(by_day).alias("_until"))
    held = held.filter(F.col("_m.total_price").isNotNull()).withColumn("_days", days)
    first = F.array_position("_days", F.col("_day"))
    after = F.coalesce(F.array_position("_days", F.col("_until")), F.size("_days") + 1)
    return held.select(F.explode(F.slice("_days", first.cast("int"), (after - first).cast("int"))).alias("snapshot_date"),
                       "id", "_m.total_price", "_m.kafka_offset")


def store_price_day(messages: DataFrame, day: dt.date, path: str) -> None:
    """Add the snapshot of ``day`` to the table at ``path``, from the one before and the day's messages.

    Deleted products stay in the stored rows, as a message with a smaller offset may still follow.
    Storing a day again replaces it; later days must then be stored again, too.
    """
    rows = messages.select("id", "total_price", "kafka_offset")
    earlier = earlier_batches(messages.sparkSession, path, before=day.toordinal())
    if earlier is not None:
        last = earlier.agg(F.max(BATCH_COL)).scalar()
        rows = rows.unionByName(earlier.filter(F.col(BATCH_COL) == last).select(*rows.columns))
    write_keyed_batch(latest_by_key(rows, ["id"], "kafka_offset"), day.toordinal(), path)


def restore_price_day(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    """The price table as it stood at the end of ``day``, which must have been stored."""
    stored = earlier_batches(spark, path).filter(F.col(BATCH_COL) == day.toordinal())
    return stored.filter(F.col("total_price").isNotNull()).select(
        F.lit(day).alias("snapshot_date"), "id", "total_price", "kafka_offset")


def price_daily_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price table at the end of each day, from the changelog."""
    return price_snapshots(_changes(spark, base_dir))


PRICE_DAILY_SNAPSHOTS_SQL = """
WITH m AS (SELECT *, DATE '1970-01-01' + CAST(floor(epoch(ingest_ts) / 86400) AS INTEGER) AS day FROM price_changelog),
d AS (SELECT DISTINCT day AS snapshot_date FROM m)
SELECT snapshot_date, id, total_price, kafka_offset FROM d JOIN m ON m.day <= d.snapshot_date
QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY kafka_offset DESC) = 1 AND total_price IS NOT NULL
"""
