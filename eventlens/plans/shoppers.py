"""What users do with items: purchase funnels, items bought together, returning visitors.

All results count distinct users, so re-sent rows, repeat visits and arrival order change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import utc_date
from eventlens.operators.ranking import top_n
from eventlens.sources.tables import read_table


def _known_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "behavior_log").filter(F.col("user_id").isNotNull())


def purchase_funnel(log: DataFrame) -> DataFrame:
    """Viewers of each item and how many of them later put it in the cart or bought it.

    A user's rows for an item shrink to three times before the shuffle: the first view and the last
    cart and buy, which follow the view exactly when any of them does.
    """
    def when(behavior: str):
        return F.when(F.col("behavior") == behavior, F.col("ts_s"))

    steps = (log.filter(F.col("behavior").isin("pv", "cart", "buy")).groupBy("item_id", "user_id")
             .agg(F.min(when("pv")).alias("_view"), F.max(when("cart")).alias("_cart"),
                  F.max(when("buy")).alias("_buy")).filter(F.col("_view").isNotNull()))
    return (steps.groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("_cart") >= F.col("_view")).alias("carters"),
                 F.count_if(F.col("_buy") >= F.col("_view")).alias("buyers"))
            .withColumn("conversion", F.col("buyers") / F.col("viewers")))


def item_purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewers, carters, buyers and conversion of every viewed item."""
    return purchase_funnel(_known_users(spark, base_dir))


ITEM_PURCHASE_FUNNEL_SQL = """
WITH v AS (SELECT item_id, user_id, min(ts_s) AS t FROM behavior_log
           WHERE behavior = 'pv' AND user_id IS NOT NULL GROUP BY ALL),
s AS (SELECT v.item_id, v.user_id,
             EXISTS (SELECT 1 FROM behavior_log b WHERE b.item_id = v.item_id AND b.user_id = v.user_id
                     AND b.behavior = 'cart' AND b.ts_s >= v.t) AS c,
             EXISTS (SELECT 1 FROM behavior_log b WHERE b.item_id = v.item_id AND b.user_id = v.user_id
                     AND b.behavior = 'buy' AND b.ts_s >= v.t) AS p FROM v)
SELECT item_id, count(*) AS viewers, count(*) FILTER (c) AS carters, count(*) FILTER (p) AS buyers,
       count(*) FILTER (p) / count(*) AS conversion
FROM s GROUP BY item_id
"""


def items_together(purchases: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` items that share most buyers with each item.

    Every pair of a user's items is counted once, smaller id first, and only the counts are mirrored.
    """
    bought = purchases.select("user_id", "item_id").distinct()
    pairs = (bought.join(bought.withColumnRenamed("item_id", "other_item_id"), "user_id")
             .filter(F.col("item_id") < F.col("other_item_id"))
             .groupBy("item_id", "other_item_id").agg(F.count(F.lit(1)).alias("buyers")))
    both = pairs.select(F.explode(F.array(
        F.struct("item_id", "other_item_id", "buyers"),
        F.struct(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id"), "buyers"))).alias("p"))
    ranked = top_n(both.select("p.*"), ["item_id"], [F.col("buyers").desc(), F.col("other_item_id").asc()], n)
    return ranked.select("item_id", "rnk", "other_item_id", "buyers")


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to ten items most often bought by the buyers of each item."""
    return items_together(_known_users(spark, base_dir).filter(F.col("behavior") == "buy"))


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM behavior_log WHERE behavior = 'buy' AND user_id IS NOT NULL),
p AS (SELECT a.item_id, o.item_id AS other_item_id, count(*) AS buyers
      FROM b a JOIN b o ON a.user_id = o.user_id AND a.item_id <> o.item_id GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, other_item_id) AS rnk,
       other_item_id, buyers
FROM p QUALIFY rnk <= 10
"""


def retention(views: DataFrame) -> DataFrame:
    """Visitors by the day of their first view and the days until they came back.

    A user's days are gathered as a set, at most one entry a day, so one shuffle of users is enough.
    """
    users = (views.select("user_id", utc_date("ts_s").alias("_day")).groupBy("user_id")
             .agg(F.min("_day").alias("cohort_date"), F.collect_set("_day").alias("_days")))
    counts = (users.select("cohort_date", F.explode("_days").alias("_day"))
              .groupBy("cohort_date", F.date_diff("_day", "cohort_date").alias("day_no"))
              .agg(F.count(F.lit(1)).alias("visitors")))
    # Everybody views a page on their first day, so the largest count is the cohort.
    size = F.max("visitors").over(Window.partitionBy("cohort_date"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention", F.col("visitors") / F.col("cohort_size")))


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each day's new visitors who view a page again, by days since."""
    return retention(_known_users(spark, base_dir).filter(F.col("behavior") == "pv"))


VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, DATE '1970-01-01' + CAST(floor(ts_s / 86400) AS INTEGER) AS day
           FROM behavior_log WHERE behavior = 'pv' AND user_id IS NOT NULL),
c AS (SELECT user_id, min(day) AS cohort_date FROM d GROUP BY 1),
s AS (SELECT cohort_date, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS day_no, count(*) AS visitors,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM d JOIN c USING (user_id) JOIN s USING (cohort_date) GROUP BY 1, 2
"""


def recommend(purchases: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best items for each buyer that they haven't bought, by what buyers of their items also bought.

    Each bought item adds at most ten suggestions, so the work follows the number of purchases.
    """
    bought = purchases.select("user_id", "item_id").distinct()
    lists = items_together(purchases).drop("rnk")
    scores = (bought.join(lists, "item_id").groupBy("user_id", F.col("other_item_id").alias("item_id"))
              .agg(F.sum("buyers").alias("score")).join(bought, ["user_id", "item_id"], "left_anti"))
    ranked = top_n(scores, ["user_id"], [F.col("score").desc(), F.col("item_id").asc()], n)
    return ranked.select("user_id", "rnk", "item_id", "score")


def personal_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to ten items for every buyer that they haven't bought yet."""
    return recommend(_known_users(spark, base_dir).filter(F.col("behavior") == "buy"))


PERSONAL_RECOMMENDATIONS_SQL = f"""
WITH b AS (SELECT DISTINCT user_id, item_id FROM behavior_log WHERE behavior = 'buy' AND user_id IS NOT NULL),
s AS (SELECT b.user_id, t.other_item_id AS item_id, CAST(sum(t.buyers) AS BIGINT) AS score
      FROM b JOIN ({BOUGHT_TOGETHER_SQL}) t USING (item_id) GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rnk, item_id, score
FROM s ANTI JOIN b USING (user_id, item_id) QUALIFY rnk <= 10
"""
