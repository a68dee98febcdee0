"""Events sent again must be stored once, also when the stream stops and goes on."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.plans import traffic
from eventlens.schemas import BEHAVIOR_LOG
from eventlens.sources.tables import read_table
from eventlens.streaming.distinct import read_events, start_distinct_events
from tests.replay import publish, write_parts
from tests.test_streaming import ONCE


def test_repeats_go_to_the_side_output(spark, sf0001, scratch):
    log = read_table(spark, sf0001, "behavior_log")
    # Made-up repeats: every fifth row comes again long after the others, in other letters.
    again = log.filter("log_offset % 5 = 0").select(
        (F.col("log_offset") + 10_000_000).alias("log_offset"), "user_id", "item_id", "category_id",
        F.concat(F.lit(" "), F.upper("behavior")).alias("behavior"), "ts_s", (F.col("ingest_ms") + 10**10).alias("ingest_ms"))
    sent = log.select(*again.columns).unionByName(again)
    files = write_parts(sent.select(*BEHAVIOR_LOG.names), f"{scratch}/parts", "ingest_ms", 6)
    for part in (slice(0, 3), slice(3, None)):
        publish(files[part], f"{scratch}/in", part.start)
        stream = spark.readStream.schema(BEHAVIOR_LOG).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        start_distinct_events(stream, f"{scratch}/out", f"{scratch}/ckpt", trigger=ONCE).awaitTermination()
    events, repeats = (read_events(spark, f"{scratch}/out/{t}").drop("sink_batch") for t in ("events", "repeats"))
    expected = traffic.first_arrivals(traffic.clean_events(sent))
    assert events.exceptAll(expected).isEmpty() and expected.exceptAll(events).isEmpty()
    assert repeats.count() == traffic.clean_events(sent).count() - expected.count() > 0
    assert repeats.join(events, "log_offset").isEmpty()
