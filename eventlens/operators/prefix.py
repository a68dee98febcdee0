"""Running (prefix) aggregates that stay parallel under skew.

Per-record outputs such as "count so far" or "best reading so far" are
prefix aggregates over an ordered sequence, per key or over all rows.  A plain
``Window.partitionBy(keys)`` puts every row of a key into one task, and a
global one puts the whole table into one task.  Here each key's sequence is cut
into **blocks** (epoch-aligned buckets of an order column, e.g. one minute of
arrival time):

1. within each (key, block) the aggregate runs as an ordinary window function;
2. each (key, block) is summarised by one row (partial aggregation absorbs
   skew before the shuffle);
3. a window over that small summary table gives each block the aggregate of
   all earlier blocks of its key (its *carry*);
4. the carry is joined back and combined with the in-block value.

The big data is shuffled once, by (key, block); the summary table has one row
per non-empty (key, block), so its size is bounded by keys x time span / block
width, independent of how many rows share a key.  AQE broadcasts it when it is
measured small and sort-merge joins it otherwise.  Block width is the tuning
knob: a block should hold at most a few million rows of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.time import floor_to

_DEFAULTS = {
    T.StringType: "", T.LongType: 0, T.IntegerType: 0, T.ShortType: 0, T.ByteType: 0,
    T.DoubleType: 0.0, T.FloatType: 0.0, T.BooleanType: False,
}


def group_keys(df: DataFrame, keys: list[str], prefix: str = "_gk") -> tuple[DataFrame, list[str]]:
    """Add null-safe grouping columns for ``keys``.

    Each key becomes a pair (is-null flag, value with nulls replaced), so a null
    key is its own group and equality joins on the pair need no null-safe
    operator.  A key that cannot be null needs no flag.  Window partitioning and joins then share one hash distribution.
    """
    names: list[str] = []
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for i, k in enumerate(keys):
        default = _DEFAULTS.get(type(types[k]))
        if default is None:
            default_col = F.lit(None).cast(types[k])
        else:
            default_col = F.lit(default).cast(types[k])
        if df.schema[k].nullable:
            df = df.withColumn(f"{prefix}{i}n", F.col(k).isNull())
            names.append(f"{prefix}{i}n")
        df = df.withColumn(f"{prefix}{i}v", F.coalesce(F.col(k), default_col))
        names.append(f"{prefix}{i}v")
    return df, names


def _combine(how: str, carry: Column, within: Column) -> Column:
    if how == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0))
    if how == "max":
        return F.greatest(carry, within)
    if how == "min":
        return F.least(carry, within)
    raise ValueError(f"unknown aggregate {how!r}")


LOWEST = -2**63
_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def blocked_prefix(df: DataFrame, keys: list[str], order: list[str], block: Column,
                   value: Column, how: str, out: str, inclusive: bool = True,
                   ties: bool = False, descending: bool = False, tasks: int | None = None) -> DataFrame:
    """Add ``out`` = ``how``-aggregate of ``value`` over the key's rows up to this one.

    ``order`` lists the columns that order rows within a key; ``block`` must be
    monotone in that order (usually a bucket of its first column).  With
    ``inclusive`` the row itself counts, otherwise only rows before it.  With
    ``ties`` all rows sharing the first order column count together (a RANGE
    frame, which needs a single order column).  ``descending`` scans from the
    end, giving suffix aggregates.  With ``tasks`` the rows are dealt to so many tasks
    and sorted there only once; ``keys`` must then be texts, numbers or booleans.
    """
    agg = _AGGS[how]
    df, gk = group_keys(df, keys)
    # Rows without a block come first, as those of a lowest block do.  Without nulls, rows stay in place for the join.
    df = df.withColumn("_blk", F.coalesce(block, F.lit(LOWEST)) if tasks else block).withColumn("_val", value)
    order_cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    w = Window.partitionBy(*gk, "_blk").orderBy(*order_cols)
    if ties:
        if len(order) != 1 or not inclusive:
            raise ValueError("ties need one order column and an inclusive frame")
        frame = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        frame = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)

    # The summary aggregates before its shuffle, so only one row per task and block moves.
    dealt = df.repartition(tasks, *gk, "_blk") if tasks else df
    staged = dealt.select("*", agg("_val").over(frame).alias("_within"))
    summary = df.groupBy(*gk, "_blk").agg(agg("_val").alias("_bagg"))
    blk_order = F.col("_blk").desc() if descending else F.col("_blk").asc()
    carry = summary.select(
        *gk, "_blk",
        agg("_bagg").over(Window.partitionBy(*gk).orderBy(blk_order)
                          .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    joined = staged.join(carry, [*gk, "_blk"]) if tasks else join_blocks(staged, carry, [*gk, "_blk"])
    result = joined.withColumn(out, _combine(how, F.col("_carry"), F.col("_within")))
    return result.drop(*gk, "_blk", "_val", "_carry", "_within")


def join_blocks(rows: DataFrame, carry: DataFrame, on: list[str]) -> DataFrame:
    """Join each row with its block's carry; null keys and blocks match each other."""
    carry = carry.withColumnsRenamed({c: f"_c{i}" for i, c in enumerate(on)})
    match = [F.col(c).eqNullSafe(F.col(f"_c{i}")) for i, c in enumerate(on)]
    return rows.join(carry, match, "inner").drop(*(f"_c{i}" for i in range(len(on))))


def blocked_lag(df: DataFrame, keys: list[str], order: list[str], block: Column,
                value: str, out: str, default=None) -> DataFrame:
    """Add ``out`` = ``value`` of the key's previous row in ``order`` (``default`` for the first).

    Inside a block this is ``lag``; the first row of a block takes the last
    value of the key's nearest earlier non-empty block.
    """
    df, gk = group_keys(df, keys)
    df = df.withColumn("_blk", block)
    ordering = F.struct(*[F.col(c) for c in order])
    summary = df.groupBy(*gk, "_blk").agg(F.max_by(F.col(value), ordering).alias("_last"))
    carry = summary.select(*gk, "_blk", F.lag("_last").over(
        Window.partitionBy(*gk).orderBy("_blk")).alias("_carry"))
    joined = join_blocks(df, carry, [*gk, "_blk"])
    prev = F.lag(value).over(Window.partitionBy(*gk, "_blk").orderBy(*order))
    filled = F.coalesce(prev, F.col("_carry"))
    if default is not None:
        filled = F.coalesce(filled, F.lit(default))
    return joined.withColumn(out, filled).drop(*gk, "_blk", "_carry")


def first_occurrence_flag(df: DataFrame, keys: list[str], value: str, order: list[str],
                          row_id: str, out: str = "_first") -> DataFrame:
    """Add ``out`` = 1 for the first row (in ``order``) of each (keys, value), else 0.

    Rows with a null ``value`` get 0.  The first rows are found by one
    aggregation (skew-safe through partial aggregation) and matched back on the
    unique ``row_id``, so no key's rows are gathered in one task.
    """
    ordering = F.struct(*[F.col(c) for c in order], F.col(row_id).alias("_rid"))
    firsts = (df.filter(F.col(value).isNotNull())
              .groupBy(*[F.col(k) for k in keys], F.col(value))
              .agg(F.min(ordering)["_rid"].alias(row_id))
              .select(row_id, F.lit(1).alias(out)))
    return (df.join(firsts, on=row_id, how="left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(0))))


def tasks_for(df: DataFrame, rows_per_task: int, least: int | None = None) -> int:
    """How many tasks share the rows of ``df`` when each gets about ``rows_per_task``.

    The rows are counted, so a task needs the same memory however large the input is.
    """
    least = least or df.sparkSession.sparkContext.defaultParallelism
    return max(least, -(-df.count() // rows_per_task))


ROWS_PER_TASK = 1_000_000


def running_distinct(df: DataFrame, keys: list[str], value: str, order: list[str], width: int, out: str) -> DataFrame:
    """Add ``out`` = number of distinct non-null ``value`` of the key among its rows up to this one.

    ``order`` names number columns that together are unique.  Rows are cut into blocks of
    ``width`` of the first one.  First occurrences are a table of their own, found among one row
    per block and value; it gives the counts before each block and, mixed into the block's rows in
    order, those inside it.  So rows are read twice and never joined with each other.  They are counted
    first and sorted by as many tasks as their number asks for.
    """
    columns = df.columns
    tasks = tasks_for(df, ROWS_PER_TASK)
    df, gk = group_keys(df, keys)
    df = df.withColumn("_blk", time_block(order[0], width))
    place = F.struct(*order)
    cells = df.groupBy(*gk, "_blk", F.col(value).alias("_value")).agg(
        F.min(place).alias("_place"), F.max(F.col(value).isNotNull()).alias("_known")).repartition(tasks, *gk, "_value")
    first = F.min("_place").over(Window.partitionBy(*gk, "_value")) == F.col("_place")
    cells = cells.withColumn("_new", (first & F.col("_known")).cast("long"))
    before = Window.partitionBy(*gk).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (cells.groupBy(*gk, "_blk").agg(F.sum("_new").alias("_in_block"))
               .select(*gk, "_blk", F.lit(None).cast(cells.schema["_place"].dataType).alias("_place"), F.sum("_in_block").over(before).alias("_new")))
    marks = cells.filter("_new = 1").select(*gk, "_blk", "_place", "_new").unionAll(earlier)
    rows = df.select(*gk, "_blk", place.alias("_place"), F.lit(None).cast("long").alias("_new"),
                     *(c for c in columns if c not in order))
    # The count before the block comes first, and every first occurrence before its own row.
    so_far = Window.partitionBy(*gk, "_blk").orderBy("_place", F.col("_new").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    counted = (rows.withColumn("_row", F.lit(True)).unionByName(marks, allowMissingColumns=True).repartition(tasks, *gk, "_blk")
               .withColumn(out, F.coalesce(F.sum("_new").over(so_far), F.lit(0))).filter("_row"))
    return counted.select(*(F.col("_place")[c].alias(c) if c in order else c for c in columns), out)


def balanced_blocks(df: DataFrame, c: str, out: str = "_block", rows_per_block: int = 2_000_000,
                    bucket: int = 10_000) -> DataFrame:
    """Add block number ``out``, which rises with ``c``, for blocks of about ``rows_per_block`` rows.

    Rows are counted per bucket of ``c``, and neighbouring buckets share a block until it is full.  So
    a stray value far away gets a small block of its own and leaves the others as they are.  A
    bucket is never split.  Only the counts, one row per bucket, pass through one task.
    """
    df = df.withColumn("_bucket", time_block(c, bucket))
    counts = df.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    blocks = counts.select(F.col("_bucket").alias("_of"),
                           F.floor(F.coalesce(before, F.lit(0)) / rows_per_block).alias(out))
    return df.join(blocks, F.col("_bucket").eqNullSafe(F.col("_of"))).drop("_bucket", "_of")


def time_block(c: str | Column, width: int) -> Column:
    """Epoch-aligned block number of an order column."""
    return (floor_to(c, width) / F.lit(width)).cast("long")
