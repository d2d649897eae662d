"""Write captured pages as WARC archives and read archives back as one row per capture.

A capture is a transaction of three records: the response (or, for a payload that is
stored already, a revisit), the request and a metadata record.  The latter two name the
response in ``WARC-Concurrent-To``; the reader joins them by that identifier.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.operators.joins import bounded_broadcast
from vigia.operators.stored import saved
from vigia.session import output_dir

#: Captures in one archive at most, so that a reader can hold a file.
FILE_CAPTURES = 5_000
#: Payloads shorter than this are always stored anew.
REVISIT_BYTES = 0

_END = "\r\n"
_RECORD = ("record_id string, record_type string, uri string, date string, concurrent_to string, refers_to string, "
           "payload_digest string, payload_bytes long, fields map<string,string>, payload binary")
_BATCH_BYTES = 1 << 23


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, 20 bits (4 digits) at a time."""
    hexadecimal = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(hexadecimal, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, page: Column, url: Column, digest: Column) -> Column:
    """A name-based identifier: the same for every attempt to write a record, and for rows that repeat wholly."""
    name = [F.coalesce(part.cast("string"), F.lit("-")) for part in (page, digest, url)]
    digest = F.md5(F.concat_ws("|", F.lit(kind), *name).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(headers: dict[str, Column], block: Column) -> Column:
    """One record; headers whose value is null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    size = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(_END, F.lit("WARC/1.1"), *lines, size), F.lit(_END * 2), block)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write one capture per row to gzipped archives under ``path``.

    Of rows with equal payloads of at least ``revisit_bytes``, the one with the smallest
    key is stored and the others refer to it; rows that share this smallest key are all
    stored, and rows without a key come last.  A null payload is an empty one; control
    characters and spaces of a URL are dropped.  Rows are dealt to archives by their bytes.
    """
    plain = pages.select(F.col(key).cast("long").alias("page"), F.col(url).alias("url"),
                         F.coalesce(F.col(payload), F.lit("")).alias("body"))
    plain = plain.withColumn("digest", payload_digest(F.col("body").cast("binary")))
    sums = saved(plain.where(F.octet_length("body") >= revisit_bytes).select("page", "url", "digest"))
    firsts = sums.groupBy("digest").agg(
        F.min(F.struct(F.col("page").isNull().alias("unknown"), "page", "url")).alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = (sums.select("page", "digest").distinct().join(firsts.drop("n"), "digest").where("NOT page <=> first.page")
                .select(F.col("page").alias("later"), F.col("digest").alias("known"), "first"))
    rows = (plain.join(bounded_broadcast(revisits), F.col("page").eqNullSafe(F.col("later")) & (F.col("digest") == F.col("known")), "left")
            .hint("rebalance", "digest", "page"))

    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    stored = F.col("first").isNull()
    names = F.col("page"), F.col("url"), F.col("digest")
    own = _record_id("response", *names)
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "")
    http = F.lit("HTTP/1.1 200 OK" + _END + "Content-Type: text/html; charset=utf-8" + _END * 2)
    response = _record({
        "WARC-Type": F.when(stored, "response").otherwise("revisit"), "WARC-Record-ID": own, "WARC-Date": now,
        "WARC-Target-URI": uri, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": F.when(~stored, _record_id("response", F.col("first.page"), F.col("first.url"), F.col("digest"))),
        "WARC-Profile": F.when(~stored, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }, F.when(stored, F.concat(http, "body")).otherwise(http))
    target = F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(" HTTP/1.1" + _END * 2))
    request = _record({
        "WARC-Type": F.lit("request"), "WARC-Record-ID": _record_id("request", *names), "WARC-Date": now,
        "WARC-Target-URI": uri, "WARC-Concurrent-To": own, "Content-Type": F.lit("application/http; msgtype=request"),
    }, target)
    metadata = _record({
        "WARC-Type": F.lit("metadata"), "WARC-Record-ID": _record_id("metadata", *names), "WARC-Date": now,
        "WARC-Target-URI": uri, "WARC-Concurrent-To": own, "Content-Type": F.lit("application/warc-fields"),
    }, F.concat(F.lit("page-id: "), F.coalesce(F.col("page").cast("string"), F.lit("")), F.lit(_END)))
    (rows.select(F.concat_ws(_END * 2, request, response, metadata).alias("value"))
     .write.option("lineSep", _END * 2).option("compression", "gzip").option("maxRecordsPerFile", FILE_CAPTURES).text(path))


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the next empty one, by lower-case name."""
    found = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def parse_records(content: bytes) -> Iterator[dict]:
    """Records of one archive file, plain or gzipped; text that is no record is skipped."""
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = _headers(stream)
        block = io.BytesIO(stream.read(int(head.get("content-length", 0))))
        fields = {}
        if head.get("content-type", "").startswith("application/http"):
            block.readline()
            fields = _headers(block)
        elif head.get("content-type") == "application/warc-fields":
            fields = _headers(block)
        payload = block.read()
        yield {
            "record_id": head.get("warc-record-id"), "record_type": head.get("warc-type"),
            "uri": head.get("warc-target-uri"), "date": head.get("warc-date"),
            "concurrent_to": head.get("warc-concurrent-to"), "refers_to": head.get("warc-refers-to"),
            "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") if head.get("warc-type") == "revisit"
            else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "payload_bytes": len(payload), "fields": list(fields.items()), "payload": payload,
        }


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``; without ``payloads`` only their size and digest."""

    schema = pa.schema([
        *[(n, pa.string()) for n in ("record_id", "record_type", "uri", "date", "concurrent_to", "refers_to", "payload_digest")],
        ("payload_bytes", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in parse_records(content.as_py()):
                    size += record["payload_bytes"] if payloads else 0
                    rows.append(record if payloads else record | {"payload": None})
                    if size > _BATCH_BYTES or len(rows) >= FILE_CAPTURES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, _RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per response or revisit, with the request and metadata that name it.

    Requests and metadata that name no such record are left out; of several for one
    response the one with the smallest identifier counts.
    """
    def concurrent(kind: str) -> DataFrame:
        whole = F.struct("record_id", "uri", "date", "fields")
        return (records.where(F.col("record_type") == kind).groupBy(F.col("concurrent_to").alias("record_id"))
                .agg(F.min_by(whole, "record_id").alias(kind)))

    return (records.where(F.col("record_type").isin("response", "revisit")).drop("concurrent_to")
            .join(concurrent("request"), "record_id", "left").join(concurrent("metadata"), "record_id", "left"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report each capture's payload and record type."""
    path = output_dir(spark, "web_archive")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    page = F.expr("try_cast(metadata.fields['page-id'] AS long)")
    captures = assemble_captures(saved(read_records(spark, path, payloads=False))).select(
        page.alias("page_id"), "record_id", "record_type", "refers_to", "payload_digest", "payload_bytes")
    stored = captures.where("record_type = 'response'").groupBy(F.col("record_id").alias("stored_in")).agg(
        F.min("page_id").alias("first_page"), F.min("payload_bytes").alias("first_bytes"))
    # a response is stored in itself, so the join has no common key for all of them
    return captures.withColumn("stored_in", F.coalesce("refers_to", "record_id")).join(stored, "stored_in", "left").select(
        "page_id", F.coalesce("first_bytes", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        F.when(F.col("record_type") == "revisit", F.col("first_page")).alias("refers_to"))
