"""Allow and block rules for page addresses, matched by one sorted sweep.

A rule is a host and a path prefix.  With the host's labels reversed (``com.example``) everything
a rule covers starts with the rule's key, so a rule is an interval of sorted keys and intervals
of different rules nest or are apart.  The sweep sorts interval ends and addresses together; the
innermost open interval is the rule in force.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventlens.llm.common import read_table

PAGE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
              ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
DEFAULT_VERDICT = "allow"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of an address; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, "\\."))


def _key(labels: Column, path: Column) -> Column:
    # A host holds no slash, so the first one ends the host part.
    return F.encode(F.concat(F.array_join(labels, "."), F.lit("/"), path), "UTF-8")


def rule_segments(rules: DataFrame) -> DataFrame:
    """Cut the sorted key range at every rule's start and end: ``pos`` and the rule in force there.

    ``depth`` counts the open intervals, so the stack's top at any point is the last interval
    opened at the current depth.  Rules of one top-level domain are swept together.
    """
    host = F.translate("host", _UPPER, _LOWER)
    rules = (rules.filter("host is not null and host <> '' and path is not null")
             .groupBy(host.alias("host"), "path").agg(F.max("verdict").alias("verdict")))
    rules = rules.select(
        _labels(F.col("host"))[0].alias("top"), _key(_labels(F.col("host")), F.col("path")).alias("lo"),
        F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
                 F.concat("host", "path").alias("rule"), "verdict").alias("rule"))
    ends = rules.select("top", F.explode(F.array(
        F.struct(F.col("lo").alias("pos"), F.lit(1).alias("step"), F.col("rule")),
        F.struct(F.concat("lo", F.lit(b"\xff")).alias("pos"), F.lit(-1).alias("step"),
                 F.lit(None).cast(rules.schema["rule"].dataType).alias("rule")))).alias("e")
    ).select("top", "e.*")
    ends = ends.withColumn("depth", F.sum("step").over(W.partitionBy("top").orderBy("pos")))
    innermost = F.last("rule", ignorenulls=True).over(W.partitionBy("top", "depth").orderBy("pos"))
    return ends.select("pos", F.struct(F.when(F.col("depth") > 0, innermost).alias("rule")).alias("state"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = DEFAULT_VERDICT) -> DataFrame:
    """Find the longest rule that fits each address.

    ``rules`` has string columns host, path and verdict.  A rule fits its host and all subdomains
    when the address's path starts with the rule's path.  Equally long rules: the longer host
    wins; a rule given twice with both verdicts blocks.  Every input row gives one row; null
    addresses and those without ``://`` have an empty host and path and get ``default``.
    Rows are dealt by a hash of their position, so a popular host spreads over all tasks, each of
    which sweeps the (small) segment table once.  Other columns are not carried.
    """
    spark = pages.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    deepest = rules.agg(F.max(F.size(F.split("host", "\\.")))).first()[0] or 1
    host, path = host_and_path(F.col(url_col))
    rows = (pages.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                         host.alias("host"), path.alias("path"))
            .withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int"))
            .withColumn("labels", _labels(F.col("host"))))
    # One key per enclosing domain, as deep as any rule; the first also carries the output columns.
    level = F.explode(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(deepest)))).alias("level")
    keys = rows.select("*", level).select(
        "part", "row", _key(F.slice("labels", 1, F.col("level")), F.col("path")).alias("pos"),
        F.lit(None).cast("struct<rule:struct<size:int,host_size:int,rule:string,verdict:string>>")
        .alias("state"),
        F.when(F.col("level") == 1, F.struct("id", "host", "path")).alias("out"))
    cuts = rule_segments(rules).select(
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        F.lit(None).cast("long").alias("row"), "pos", "state",
        F.lit(None).cast(keys.schema["out"].dataType).alias("out"))
    sweep = W.partitionBy("part").orderBy("pos", F.col("row").asc_nulls_first()).rowsBetween(
        W.unboundedPreceding, W.currentRow)
    best = (keys.unionByName(cuts)
            .withColumn("state", F.last("state", ignorenulls=True).over(sweep))
            .filter("row is not null")
            .groupBy("part", "row").agg(F.max("state.rule").alias("rule"), F.max("out").alias("out")))
    return best.select(F.col("out.id").alias(id_col), "out.host", "out.path", "rule.rule",
                       F.coalesce("rule.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every crawled page by the shop's address rules."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, base_dir, "pages"), rules)
