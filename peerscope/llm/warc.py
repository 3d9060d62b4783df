"""WARC archives of web pages: a writer, and a data source that reads headers first.

The writer lays out whole records with DataFrame functions and leaves files,
compression and task commits to Spark's text sink. The reader plans one
partition for each file. It takes predicates on the record type and on other
header fields, checks them as soon as a record's header is parsed, and passes
over the payloads of records that nobody asked for without decoding them.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull

from peerscope.llm.tasks import send_package

#: Column of the reader to header field.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_length": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload binary"
#: Payload bytes that a batch of records holds, unless a single one has more.
BATCH_BYTES = 8 << 20


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def page_of(record: Column) -> Column:
    """The page id in a record id, null for null."""
    return F.regexp_extract(record, "^<urn:page:(.*)>$", 1)


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 100,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one gzipped WARC record for each row of ``pages`` into files under ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the smallest id is written as ``response``; the others become
    ``revisit`` records without payload that refer to it. A null page is an
    empty payload; white space and control signs in a URL are written as
    ``%20``. Ids are unique and not null. Other columns are not read.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"))
    digests = pages.select("id", F.octet_length("html").alias("size"), F.sha2("html", 256).alias("digest"))
    large = digests.where(F.col("size") >= min_revisit_bytes).select("id", F.unhex("digest").alias("digest"))
    firsts = large.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(firsts, "digest").where("id != first_id").select("id", "first_id")

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{HEADERS[name]}: "), value, F.lit("\r\n")), F.lit(""))

    again = F.col("first_id").isNotNull()
    body = F.when(again, F.lit("")).otherwise(F.col("html"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("record_type", F.when(again, "revisit").otherwise("response")),
        field("record_id", record_id(F.col("id"))),
        F.lit(f"WARC-Date: {date}\r\n"),
        field("target_uri", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        field("refers_to", record_id(F.col("first_id"))),
        field("payload_digest", F.concat(F.lit("sha256:"), F.sha2("html", 256))),
        field("payload_length", F.octet_length("html").cast("string")),
        F.lit("Content-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
        body,
        F.lit("\r\n\r"),  # the sink's line end completes the record
    )
    written = pages.join(revisits, "id", "left").select(record.alias("value"))
    written.write.option("compression", "gzip").option("lineSep", "\n").text(path)


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """Reads all files of a folder that any pyarrow file system can open."""

    def __init__(self, options: dict[str, str]):
        self.path, self.with_payload = options["path"], options.get("payload", "true").lower() != "false"
        self.wanted: dict[str, set] = {}  # allowed values of header fields

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equality and membership tests on header fields; hand back the rest."""
        for f in filters:
            name = f.attribute[0] if hasattr(f, "attribute") else None
            if name in HEADERS and isinstance(f, (EqualTo, In)):
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.wanted[name] = self.wanted.get(name, values) & values
            elif not (isinstance(f, IsNotNull) and name == "record_type"):  # every record has a type
                yield f

    def partitions(self) -> list[ArchiveFile]:
        files, root = pa.fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(pa.fs.FileSelector(root, recursive=True))
        return [ArchiveFile(f.path) for f in found if f.is_file and f.size and not f.base_name.startswith(("_", "."))]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        files, _ = pa.fs.FileSystem.from_uri(self.path)
        names = [*HEADERS, "payload"]
        schema = pa.schema([(name, pa.string()) for name in HEADERS] + [("payload", pa.binary())])
        rows, held = [], 0
        with files.open_input_stream(partition.path, compression="gzip" if partition.path.endswith(".gz") else None) as stream:
            for row in self.records(io.BufferedReader(stream, 1 << 20)):
                rows.append(row)
                held += len(row[-1] or b"") + 500
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], schema)

    def records(self, stream: io.BufferedReader) -> Iterator[tuple]:
        """Header fields and payload of each record that passes the pushed filters."""
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no record starts at {line[:40]!r}")
            header = {}
            while (line := stream.readline().rstrip(b"\r\n")):
                name, _, value = line.partition(b":")
                header[name.decode().lower()] = value.strip().decode()
            row = [header.get(field.lower()) for field in HEADERS.values()]
            length = int(header["content-length"])
            if all(value in self.wanted.get(name, (value,)) for name, value in zip(HEADERS, row, strict=True)):
                payload = stream.read(length)
                yield (*row, payload if self.with_payload else None)
            else:
                skip(stream, length)
            skip(stream, 4)  # two line ends close a record


def skip(stream: io.BufferedReader, n: int) -> None:
    """Pass over bytes without keeping them."""
    while n > 0:
        n -= len(stream.read(min(n, 1 << 20))) or n


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``; option ``payload=false`` reads headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of all archives under ``path``, with filters on header fields pushed into the reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    send_package(spark)
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload)).load(path)
