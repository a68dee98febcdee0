"""Word counts of a raw text feed per processing-time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import tokens
from eventlens.operators.windows import window_count
from eventlens.sources.tables import read_table

WINDOW_MS = 5000


def word_counts(lines: DataFrame, time_col: str = "ingest_ms", size_ms: int = WINDOW_MS) -> DataFrame:
    """Occurrences of every token per tumbling window of ``time_col`` (epoch ms)."""
    words = lines.select(time_col, F.explode(tokens("value")).alias("word"))
    counted = window_count(words, ["word"], time_col, size_ms, unit="ms")
    return counted.select("window_start", "window_end", "word", "n")


def windowed_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of the text feed in five-second arrival windows."""
    return word_counts(read_table(spark, base_dir, "text_lines"))


WINDOWED_WORD_COUNT_SQL = """
WITH s AS (SELECT ingest_ms, regexp_replace(value, '[ ,]+$', '') AS t FROM text_lines),
w AS (SELECT ingest_ms, unnest(regexp_split_to_array(t, '[ ,]')) AS word FROM s WHERE t <> '')
SELECT to_timestamp(ingest_ms // 5000 * 5) AS window_start,
       to_timestamp(ingest_ms // 5000 * 5 + 5) AS window_end, word, count(*) AS n
FROM w GROUP BY ALL
"""
