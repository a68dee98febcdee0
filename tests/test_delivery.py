"""The transactional delivery sink with a service that keeps its records in a folder."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import StreamingQueryException

from eventlens.sources.delivery import Delivery
from tests.replay import publish
from tests.test_streaming import ONCE


class FolderService:
    """Receiving side made up for the test; refuses the record 7 as long as a file named 'refuse' exists."""

    def __init__(self, options):
        self.root = options["root"]

    def _write(self, kind, name, value):
        os.makedirs(os.path.join(self.root, kind), exist_ok=True)
        with open(os.path.join(self.root, kind, name), "a") as file:
            file.write(json.dumps(value) + "\n")

    def stage(self, ticket, records):
        if any(r["n"] == 7 for r in records) and os.path.exists(os.path.join(self.root, "refuse")):
            raise ValueError("refused")
        self._write("staged", ticket, records)

    def commit(self, batch, tickets):
        self._write("committed", batch, tickets)

    def abort(self, batch, tickets):
        self._write("aborted", batch, tickets)

    def published(self):
        """Batch id, number of records in each call, and records, of the committed tickets."""
        out = {}
        for batch in os.listdir(os.path.join(self.root, "committed")):
            with open(os.path.join(self.root, "committed", batch)) as file:
                tickets = json.loads(file.readlines()[-1])
            calls = [json.loads(line) for t, n in tickets.items() if n for line in open(os.path.join(self.root, "staged", t))]
            assert sum(map(len, calls)) == sum(tickets.values())
            out[batch] = ([len(c) for c in calls], sorted(r["n"] for c in calls for r in c))
        return out


def options(root):
    return {"service": "tests.test_delivery:FolderService", "root": root, "batchSize": "4"}


def test_table_is_one_committed_batch(spark, scratch):
    spark.dataSource.register(Delivery)
    root = os.path.join(scratch, "service")
    spark.range(20).withColumnRenamed("id", "n").repartition(3).write.format("delivery").options(**options(root)).mode("append").save()
    (sizes, records), = FolderService({"root": root}).published().values()
    assert records == list(range(20)) and max(sizes) <= 4


def test_failed_batch_is_aborted_and_sent_again(spark, scratch):
    spark.dataSource.register(Delivery)
    watched, root, ckpt = (os.path.join(scratch, d) for d in ("in", "service", "ckpt"))
    os.makedirs(root)
    refuse = os.path.join(root, "refuse")
    open(refuse, "w").close()
    for i, numbers in enumerate([range(5), range(5, 12)]):
        source = os.path.join(scratch, f"s{i}")
        spark.createDataFrame([(n,) for n in numbers], "n long").coalesce(1).write.parquet(source)
        publish([os.path.join(source, f) for f in os.listdir(source) if f.endswith(".parquet")], watched, i)

    def run():
        stream = spark.readStream.schema("n long").option("maxFilesPerTrigger", 1).parquet(watched)
        stream.writeStream.format("delivery").options(**options(root)).option("checkpointLocation", ckpt).trigger(**ONCE).start().awaitTermination()

    with pytest.raises(StreamingQueryException):
        run()
    service = FolderService({"root": root})
    assert {b: r for b, (_, r) in service.published().items()} == {"0": [0, 1, 2, 3, 4]}
    assert os.listdir(os.path.join(root, "aborted")) == ["1"]
    os.remove(refuse)
    run()
    assert {b: r for b, (_, r) in service.published().items()} == {"0": [0, 1, 2, 3, 4], "1": [5, 6, 7, 8, 9, 10, 11]}
