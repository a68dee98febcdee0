"""Replay a table as a growing folder of files, in arrival order, for streaming tests."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import DataFrame


def write_parts(df: DataFrame, folder: str, order_col: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files ordered by ``order_col``; return them in order."""
    staging = folder + "_staging"
    df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col).write.parquet(staging)
    files = sorted(glob.glob(os.path.join(staging, "part-*.parquet")))
    return files


def publish(files: list[str], folder: str, start_index: int = 0) -> None:
    """Copy files into the watched folder with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files, start=start_index):
        dst = os.path.join(folder, f"part-{i:05d}.parquet")
        shutil.copyfile(f, dst)
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))
