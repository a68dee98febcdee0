"""Write pages to WARC archives and read archives as a table of chunks.

A record's payload is read in chunks: each is a row with the record's id, the chunk's number and
the size and SHA-256 digest of the payload so far.  No step on the reading side holds a whole
record, and the last chunk's digest is the payload's.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import prepare, read_table, stored

CHUNK_BYTES = 1 << 20
MIN_SHARED_BYTES = 100
_SALTS = 32
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_ID = "urn:page:"

CHUNKS = ("record_id long, record_type string, refers_to long, chunk int, data binary, "
          "payload_bytes long, payload_digest string, last boolean")


def mark_revisits(pages: DataFrame, id_col: str, payload_col: str,
                  min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """Add ``refers_to``: the smallest id with an equal payload, for all others that hold it.

    The pages of one widely copied payload are dealt over ``_SALTS`` tasks.
    """
    marked = pages.select(F.col(id_col).alias("id"), F.coalesce(
        F.col(payload_col).cast("string"), F.lit("")).alias("payload"), *(
        [F.col("url").cast("string").alias("url")] if "url" in pages.columns else [F.lit(None).cast("string").alias("url")]))
    marked = marked.withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256))
    big = F.octet_length("payload") >= min_bytes
    firsts = (marked.filter(big).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .filter("n > 1").select("digest", "first", F.explode(
                  F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt")))
    return (marked.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(_SALTS)).cast("int"))
            .join(firsts, ["digest", "salt"], "left")
            .select("id", "url", "payload", "digest",
                    F.when(F.col("first") != F.col("id"), F.col("first")).alias("refers_to")))


def _filesystem(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> tuple[bytes, list]:
    """Header and body parts of one record; a revisit has no payload of its own."""
    target = "".join(c for c in url or "" if c.isprintable() and c != " ")
    revisit = refers_to is not None
    size = len(_HTTP) + (0 if revisit else len(payload))
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>", f"WARC-Target-URI: {target}",
             f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {len(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {size}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{_ID}{refers_to}>"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode(), [_HTTP] + ([] if revisit else [payload])


def write_archives(marked: DataFrame, folder: str) -> DataFrame:
    """Write one compressed archive per task below ``folder``; returns the files and record counts.

    A repeated task writes a file of its own name, and only the files named in the returned
    table count, so a lost executor leaves no record twice.  Every record is a gzip member.
    """
    def write(batches):
        files, path = _filesystem(folder)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        files.create_dir(path, recursive=True)
        n = 0
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    page_id, url, payload, digest, refers_to = (c[i].as_py() for c in batch.columns)
                    header, body = _record(page_id, url, payload, digest, refers_to)
                    gz = zlib.compressobj(1, wbits=31)
                    out.write(gz.compress(header))
                    for part in body:
                        for at in range(0, len(part), CHUNK_BYTES):
                            out.write(gz.compress(memoryview(part)[at:at + CHUNK_BYTES]))
                    out.write(gz.compress(b"\r\n\r\n") + gz.flush())
                    n += 1
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "records": [n]})

    return stored(marked.select("id", "url", F.col("payload").cast("binary"), "digest", "refers_to")
                  .mapInArrow(write, "file string, records long"))


class _Reader:
    """Decompressed bytes of an archive of gzip members, read piece by piece."""

    def __init__(self, stream):
        self.stream, self.gz, self.raw, self.buffer = stream, zlib.decompressobj(31), b"", bytearray()

    def fill(self) -> bool:
        if self.gz.eof:
            self.raw, self.gz = self.gz.unused_data, zlib.decompressobj(31)
        data = self.raw or self.gz.unconsumed_tail or self.stream.read(CHUNK_BYTES)
        self.raw = b""
        self.buffer += self.gz.decompress(data, CHUNK_BYTES)
        return bool(data)

    def take(self, n: int) -> bytes:
        """The next bytes, at most ``n``."""
        while not self.buffer and self.fill():
            pass
        out = bytes(self.buffer[:n])
        del self.buffer[:n]
        return out

    def until(self, mark: bytes) -> bytes:
        """Everything up to and with ``mark``; empty at the end of the archive."""
        while (at := self.buffer.find(mark)) < 0:
            if not self.fill():
                if self.buffer:
                    raise ValueError("archive ends inside a record")
                return b""
        out = bytes(self.buffer[:at + len(mark)])
        del self.buffer[:at + len(mark)]
        return out


def archive_chunks(stream, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Rows of ``CHUNKS`` for one archive; an empty payload has one chunk without bytes."""
    reader = _Reader(stream)
    while header := reader.until(b"\r\n\r\n"):
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:] if line)
        record = fields["WARC-Record-ID"].strip("<>").removeprefix(_ID)
        record = int(record) if record else None
        left = int(fields["Content-Length"]) - len(reader.until(b"\r\n\r\n"))
        if fields["WARC-Type"] == "revisit":
            yield (record, "revisit", int(fields["WARC-Refers-To"].strip("<>").removeprefix(_ID)), 0, b"",
                   int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].split(":")[1], True)
        else:
            digest, size, number = hashlib.sha256(), 0, 0
            while True:
                data = reader.take(min(left, chunk_bytes)) if left else b""
                if left and not data:
                    raise ValueError("archive ends inside a payload")
                left, size = left - len(data), size + len(data)
                digest.update(data)
                yield record, "response", None, number, data, size, digest.hexdigest(), not left
                number += 1
                if not left:
                    break
        if reader.until(b"\r\n\r\n") != b"\r\n\r\n":
            raise ValueError(f"record {record} is longer than its stated length")


def read_archives(files: DataFrame, with_data: bool = True) -> DataFrame:
    """Chunk table (columns of ``CHUNKS``) of the archives in column ``file``."""
    schema = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("chunk", pa.int32()), ("data", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("last", pa.bool_())])

    def read(batches):
        for batch in batches:
            for file in batch.column(0).to_pylist():
                files, path = _filesystem(file)
                rows, size = [], 0
                with files.open_input_stream(path, compression=None) as stream:
                    for row in archive_chunks(stream):
                        size += len(row[4])
                        rows.append(row if with_data else (*row[:4], None, *row[5:]))
                        if size > 8 * CHUNK_BYTES or len(rows) >= 5000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(
                                zip(*rows), schema)], schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(
                        zip(*rows), schema)], schema=schema)

    spark = files.sparkSession
    parts = max(files.count(), 1)
    names = files.select("file").repartition(min(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return names.mapInArrow(read, CHUNKS)


def archive_pages(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html",
                  folder: str | None = None) -> DataFrame:
    """Archive pages, read the archives back and report every record.

    Of pages with equal payloads of 100 bytes or more the one with the smallest id is a response
    and the others revisit it.  Ids are unique; pages without one are always responses.  Null
    payloads are empty.
    The archives stay in ``folder``, by default a new one in the shared work folder.
    """
    spark = pages.sparkSession
    work = prepare(spark)
    folder = folder or f"{work.rstrip('/')}/warc-{uuid.uuid4().hex}"
    files = write_archives(mark_revisits(pages, id_col, payload_col), folder)
    return read_archives(files, with_data=False).filter("last").select(
        F.col("record_id").alias(id_col), "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all crawled pages and list the records as read back."""
    return archive_pages(read_table(spark, base_dir, "pages"))
