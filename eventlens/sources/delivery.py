"""Delivery to an external service as a Spark data source that commits or aborts whole batches.

Register it once, then write any table or stream::

    spark.dataSource.register(Delivery)
    stream.writeStream.format("delivery").option("service", "shop.alerts:AlertService").start()

Tasks hand records to the service under a ticket of their own, and the service keeps them back.  When
every task has succeeded, the batch is committed with its tickets and may be published.  When one fails
for good, the batch is aborted, and a restarted stream sends it again under the same id.
"""

from __future__ import annotations

import importlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Row
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, DataSourceWriter, WriterCommitMessage

BATCH_SIZE = 500


class Service(Protocol):
    """What the receiving side offers; made from the writer's options wherever it is needed."""

    def stage(self, ticket: str, records: list[dict]) -> None:
        """Take records without publishing them.  Tickets of failed tasks are never named again."""

    def commit(self, batch: str, tickets: dict[str, int]) -> None:
        """Publish a batch: its tickets and their numbers of records.

        A batch id that was committed before is the same batch, sent again after a failure.
        """

    def abort(self, batch: str, tickets: dict[str, int]) -> None:
        """Forget what was staged."""


@dataclass
class Staged(WriterCommitMessage):
    ticket: str
    records: int


def _tickets(messages: list[Staged | None]) -> dict[str, int]:
    return {m.ticket: m.records for m in messages if m is not None}


class DeliveryWriter(DataSourceWriter, DataSourceStreamWriter):
    """Writer of tables and streams; a table is one batch with an id of its own."""

    def __init__(self, options: dict[str, str]):
        self.options = options  # Spark ignores the case of their names
        self.batch = uuid.uuid4().hex

    def service(self) -> Service:
        module, name = self.options["service"].split(":")
        return getattr(importlib.import_module(module), name)(self.options)

    def write(self, iterator: Iterator[Row]) -> Staged:
        service, ticket, sent, held = self.service(), uuid.uuid4().hex, 0, []
        size = int(self.options.get("batchSize", BATCH_SIZE))
        for row in iterator:
            held.append(row.asDict(recursive=True))
            if len(held) == size:
                service.stage(ticket, held)
                sent, held = sent + size, []
        if held:
            service.stage(ticket, held)
        return Staged(ticket, sent + len(held))

    def commit(self, messages: list[Staged | None], batchId: int | None = None) -> None:
        self.service().commit(self.batch if batchId is None else str(batchId), _tickets(messages))

    def abort(self, messages: list[Staged | None], batchId: int | None = None) -> None:
        self.service().abort(self.batch if batchId is None else str(batchId), _tickets(messages))


class Delivery(DataSource):
    """Options: ``service`` (module:Class), ``batchSize`` (records a call) and any the service reads."""

    @classmethod
    def name(cls) -> str:
        return "delivery"

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return DeliveryWriter(self.options)

    def streamWriter(self, schema, overwrite: bool) -> DataSourceStreamWriter:
        return DeliveryWriter(self.options)
