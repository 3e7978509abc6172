"""Web archives (WARC 1.1) in which repeated payloads are stored once.

Page headers meet by payload digest; of pages with equal payloads one keeps its
response, and the others become revisit records that refer to it.  Archives are
written and listed by Spark, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatline.session import scratch_path

END = "\r\n"
ARCHIVE_RECORDS = 2000
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20
RECORD_DDL = ("record_id string, record_type string, page_id long, url string, refers_to string, digest string, "
              "payload string, payload_bytes long")


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 of a text's UTF-8 bytes."""
    hexadecimal = F.sha1(payload)
    # Five hex digits are four base32 digits; conv() writes those as 0-9 and A-V.
    parts = [F.lpad(F.conv(F.substring(hexadecimal, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page, F.lit(">"))


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add `name`, `digest` and `original` (the name of the page that holds the payload; null for that page).

    Of equal payloads the page with the largest page_id is the original; null
    ids come first, and of rows that repeat an id one is taken.  A null html is
    an empty payload.
    """
    number = F.monotonically_increasing_id()
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("row", number)
    rows = rows.withColumn("digest", payload_digest(F.col("html")))
    last = rows.groupBy("digest").agg(F.max(F.struct("page_id", "row")).alias("last"))
    name = F.concat_ws(":", F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.col("row"))
    last_name = F.concat_ws(":", F.coalesce(F.col("last.page_id").cast("string"), F.lit("none")), F.col("last.row"))
    return rows.join(last, "digest").select(
        "page_id", "url", "html", "digest", name.alias("name"),
        F.when(F.col("row") != F.col("last.row"), last_name).alias("original"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per page into gzip-compressed archives of at most ARCHIVE_RECORDS records.

    A revisit record has no payload; its headers carry the digest.
    """
    rows = with_revisits(pages)
    revisit = F.col("original").isNotNull()
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "")
    payload = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    headers = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("name"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.when(F.col("url").isNotNull(), F.concat(F.lit("WARC-Target-URI: "), url)),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("original")))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length(payload)),
    ]
    record = F.concat(F.concat_ws(END, *headers), F.lit(END + END), payload)
    # Each record ends with two line ends, which the text writer adds.
    rows.select(record.alias("value")).write.options(
        lineSep=END + END, compression="gzip", maxRecordsPerFile=ARCHIVE_RECORDS).text(path)


_HEADER = re.compile(rb"^([^:\r\n]+): ?([^\r\n]*)\r?$", re.MULTILINE)


def parse_archive(content: bytes) -> Iterator[dict]:
    """Records of one archive, delimited by their Content-Length."""
    data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        headers = {k.decode().lower(): v.decode() for k, v in _HEADER.findall(data, at, end + 1)}
        start = end + 4
        size = int(headers["content-length"])
        payload = data[start:start + size]
        at = start + size + 4
        name = headers["warc-record-id"].removeprefix("<urn:page:").removesuffix(">")
        page_id = name.split(":")[0]
        yield {
            "record_id": name, "record_type": headers["warc-type"],
            "page_id": None if page_id == "none" else int(page_id), "url": headers.get("warc-target-uri"),
            "refers_to": headers.get("warc-refers-to", "").removeprefix("<urn:page:").removesuffix(">") or None,
            "digest": headers["warc-payload-digest"].removeprefix("sha1:"),
            "payload": payload.decode(), "payload_bytes": size,
        }


_RECORDS = pa.schema([(name, pa.int64() if kind == "long" else pa.string())
                      for name, kind in (field.split() for field in RECORD_DDL.split(", "))])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            rows, size = [], 0
            for record in parse_archive(content.as_py()):
                rows.append(record)
                size += record["payload_bytes"]
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORDS)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives in a folder; each archive is read by one task."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_records, RECORD_DDL)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give revisit records the size of the response that they refer to, and check responses by digest.

    Adds `payload_digest` (recomputed from the response's payload) and
    `refers_to_page`.
    """
    headers = records.select(
        "record_id", "record_type", "page_id", "url", "refers_to", "payload_bytes",
        F.when(F.col("record_type") == "response", payload_digest(F.col("payload"))).alias("payload_digest"))
    responses = headers.where("record_type = 'response'")
    originals = headers.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(
        responses.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("refers_to_page"),
                         "payload_bytes", "payload_digest"), "refers_to", "left")
    return responses.withColumn("refers_to_page", F.lit(None).cast("long")).unionByName(originals)


def archive_report(pages: DataFrame) -> DataFrame:
    """Write pages to archives in the shared scratch folder, read them back and list the records."""
    path = scratch_path(pages.sparkSession, "archives")
    write_archives(pages, path)
    return resolve_revisits(read_archives(pages.sparkSession, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("refers_to_page").alias("refers_to"))
