"""Web archives without repeated payloads.

Pages are written as WARC files with one response record each. Reading them back, the headers
alone are grouped by payload digest. Of the records with one payload a single response stays; the
others become short revisit records that refer to it. A second archive is written with these.

Spark's text writer makes the files: a record is one row, and the row separator is the blank
lines that end a WARC record. The files are gzip-compressed.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.llm.tables import stored
from carestat.session import fresh_dir

END = "\r\n\r\n"
#: Records of one file. A task reads a file as a stream, but holds its compressed bytes.
FILE_RECORDS = 5_000
#: Smaller payloads are always kept as responses.
SMALLEST = 0
#: Payload bytes that a task hands on at once.
BATCH = 8_000_000
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """Bare upper-case base32 of the SHA-1 of a payload."""

    def symbols(digest: Column, part: int) -> Column:
        # Five hexadecimal digits are 20 bits, that is four symbols.
        bits = F.conv(F.substring(digest, part * 5 + 1, 5), 16, 10).cast("int")
        return F.concat(*[F.substring(F.lit(_BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)])

    # The transform binds the hash, so each payload is hashed once and not for each symbol.
    return F.transform(F.array(F.sha1(payload)), lambda digest: F.concat(*[symbols(digest, part) for part in range(8)]))[0]


def _record(kind: Column, payload: Column, refers_to: Column) -> Column:
    """A WARC record as text, without the blank lines that end it.

    It has a new date and is made from ``page_id``, ``url``, ``digest`` and ``size``. Null fields
    are left out. A character that would break a header line is escaped.
    """
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    body = F.concat(F.lit(HTTP), F.when(kind == "revisit", "").otherwise(payload))
    fields = {
        "WARC-Type": kind,
        "WARC-Date": F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Record-ID": F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">")),
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Payload-Length": F.col("size"),
        "WARC-Profile": F.when(kind == "revisit", SAME_PAYLOAD),
        "WARC-Refers-To": F.concat(F.lit("<urn:page:"), refers_to.cast("string"), F.lit(">")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.when(kind == "revisit", 0).otherwise(F.col("size")) + len(HTTP),
    }
    lines = [F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value.cast("string")), F.lit("")) for name, value in fields.items()]
    return F.concat(F.lit("WARC/1.1"), *lines, F.lit(END), body)


def _write(records: DataFrame, path: str) -> None:
    records.write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def write_archive(pages: DataFrame, path: str) -> None:
    """Writes a response record for each row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``."""
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.octet_length(html).alias("size"), payload_digest(html).alias("digest"))
    _write(rows.select(_record(F.lit("response"), F.col("html"), F.lit(None))), path)


def parse_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload of each record of an uncompressed archive."""
    while file.readline():
        header = {}
        while line := file.readline().strip():
            name, _, value = line.decode().partition(": ")
            header[name] = value
        body = file.read(int(header["Content-Length"]))
        file.read(len(END))
        yield header, body[body.index(END.encode()) + len(END) :]


def read_archive(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """The records of the archives below ``path``.

    Returns ``page_id``, ``url``, ``digest``, ``size`` (both of the full payload), ``kind``,
    ``refers_to`` and, on request, ``payload``. A response whose payload doesn't have its digest
    fails the read.
    """
    names = ["page_id", "url", "digest", "size", "kind", "refers_to", *["payload"] * payloads]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), *[pa.string()] * payloads]

    def number(name: str | None) -> int | None:
        found = (name or "none").removeprefix("<urn:page:").removesuffix(">")
        return None if found == "none" else int(found)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(*pair) for pair in zip(columns, types, strict=True)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for content in batch.column("content"):
                with gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())) as packed:
                    for header, payload in parse_records(io.BufferedReader(packed, 1 << 20)):
                        digest = header["WARC-Payload-Digest"].removeprefix("sha1:")
                        if header["WARC-Type"] == "response" and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"payload of {header['WARC-Record-ID']} is damaged")
                        row = number(header["WARC-Record-ID"]), header.get("WARC-Target-URI"), digest, int(header["WARC-Payload-Length"])
                        row += header["WARC-Type"], number(header.get("WARC-Refers-To"))
                        rows.append((*row, payload.decode()) if payloads else row)
                        held += len(payload) * payloads
                        if len(rows) >= FILE_RECORDS or held > BATCH:
                            yield batch_of(rows)
                            rows, held = [], 0
        yield batch_of(rows)

    kind = "page_id long, url string, digest string, size long, kind string, refers_to long" + ", payload string" * payloads
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, kind)


def resolve_revisits(spark: SparkSession, path: str, to: str, smallest: int = SMALLEST) -> None:
    """Writes the archives below ``path`` again below ``to``, each payload once.

    Of the records whose equal payloads have at least ``smallest`` bytes, the one with the largest
    page id stays a response. Records that tie for it all stay. The others become revisits, those
    without id too, unless no record with this payload has one.
    """
    headers = read_archive(spark, path).where(F.col("size") >= smallest)
    same = headers.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1 and original is not null")
    records = read_archive(spark, path, payloads=True).join(stored(same.select("digest", "original"), "repeated-payloads"), "digest", "left")
    again = F.col("original").isNotNull() & (F.col("page_id").isNull() | (F.col("page_id") < F.col("original")))
    _write(records.select(_record(F.when(again, "revisit").otherwise("response"), F.col("payload"), F.when(again, F.col("original")))), to)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archives ``pages``, removes repeated payloads, and lists the records of the new archive.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null ``html`` is an empty payload. Returns
    one row per input row as :func:`read_archive` does. An empty table gives an empty archive.
    """
    first, second = fresh_dir(pages.sparkSession, "archive"), fresh_dir(pages.sparkSession, "archive-without-copies")
    write_archive(pages, first)
    resolve_revisits(pages.sparkSession, first, second)
    return read_archive(pages.sparkSession, second)


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all ``pages``."""
    records = archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return records.select(
        "page_id", F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"), F.col("kind").alias("record_type"), "refers_to"
    )
