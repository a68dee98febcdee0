"""Ordered per-key scans for logic that is a genuine state machine.

Some outputs depend on every earlier row of a key through state that has no
associative summary (an alert that arms, cancels and fires on deadlines).
These run as one sequential pass per key: rows are hash-partitioned by key,
sorted within each partition by (key, order) -- an external sort that spills
-- and streamed through a small Python state machine in Arrow batches by
``mapInPandas``.  Memory per task is one key's state, never the key's rows.
"""

from __future__ import annotations

from typing import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import ship_library

# A step function receives (state, row) and returns (state, output rows).
# ``row`` is a tuple of the scanned columns; output rows are tuples in the
# order of the output schema.  ``finish(key, state)`` emits rows at the end
# of a key's sequence.
StepFn = Callable[[object, tuple], tuple[object, list[tuple]]]


def ordered_scan(df: DataFrame, keys: list[str], order: list[str], columns: list[str],
                 init: Callable[[], object], step: StepFn,
                 finish: Callable[[tuple, object], list[tuple]], schema: str,
                 num_partitions: int | None = None) -> DataFrame:
    """Run a per-key state machine over rows in ``order``.

    ``columns`` are passed to ``step`` in that order after the key values, so
    a row is ``(*key_values, *column_values)``.
    """
    ship_library(df.sparkSession)
    names = list(keys) + [c for c in columns if c not in keys]
    nk = len(keys)
    parts = [F.col(k) for k in keys]
    arranged = (df.repartition(num_partitions, *parts) if num_partitions
                else df.repartition(*parts))
    arranged = arranged.sortWithinPartitions(*keys, *order).select(*names)
    out_cols = [s.strip().split(" ")[0] for s in schema.split(",")]

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        state = None
        for pdf in batches:
            out: list[tuple] = []
            arrays = [pdf[c].tolist() for c in names]
            for row in zip(*arrays):
                key = row[:nk]
                if key != current:
                    if current is not None:
                        out.extend(finish(current, state))
                    current, state = key, init()
                state, emitted = step(state, row)
                out.extend(emitted)
            if out:
                yield pd.DataFrame.from_records(out, columns=out_cols)
        if current is not None:
            tail = finish(current, state)
            if tail:
                yield pd.DataFrame.from_records(tail, columns=out_cols)

    return arranged.mapInPandas(run, schema)
