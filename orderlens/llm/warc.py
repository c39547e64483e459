"""A web archive that stores every payload once, under its digest.

An archive is a folder of two tables: ``headers``, the exact WARC header of
every record with its payload's digest, and ``payloads``, the bytes of every
distinct payload.  Joining them gives back the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.store import saved

LEAST_SHARED_BYTES = 100
_END = "\r\n"


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a NULL value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_END)), F.lit(""))


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new archive.

    Of records with equal payloads of :data:`LEAST_SHARED_BYTES` or more, that
    with the smallest ``page_id`` is a ``response`` and the others are
    ``revisit`` records that refer to it; rows repeating its id, and rows of a
    group without ids, are responses too.  A NULL ``html`` is an empty payload,
    a NULL ``url`` leaves its field out, and line breaks in a ``url`` are
    percent-encoded.  ``date`` is the capture time, which pages lack.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    full = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    full = full.withColumn("digest", F.sha2("payload", 256))
    full.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{folder}/payloads")

    records = saved(full.select("page_id", "url", "digest", F.length("payload").alias("size")), "archive-records")
    originals = saved(records.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1"), "shared-payloads")
    revisit = F.coalesce(F.col("page_id") != F.col("original"), F.col("original").isNotNull())
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.coalesce(_urn(F.col("page_id")), F.lit("<urn:page:>"))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", url),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _field("WARC-Refers-To", F.when(revisit, _urn(F.col("original")))),
        _field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _field("Content-Type", F.lit("text/html")),
        _field("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")))
    records.join(originals.drop("copies"), "digest", "left").select("digest", header.alias("header")).write.parquet(
        f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: its ``header``, full ``payload``, and the fields read from the header.

    Each stored payload's digest is computed anew; one that differs from the
    digest it is stored under fails the read.
    """
    stored = spark.read.parquet(f"{folder}/payloads")
    checked = stored.select(
        "digest", "payload", F.length("payload").cast("long").alias("payload_bytes"),
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))).alias("payload_digest"))

    def field(pattern: str) -> Column:
        return F.nullif(F.regexp_extract("header", rf"\r\n{pattern}\r\n", 1), F.lit(""))

    return spark.read.parquet(f"{folder}/headers").join(checked, "digest").select(
        field("WARC-Record-ID: <urn:page:(-?[0-9]*)>").cast("long").alias("page_id"),
        "payload_bytes", "payload_digest", field("WARC-Type: ([a-z]+)").alias("record_type"),
        field("WARC-Refers-To: <urn:page:(-?[0-9]+)>").cast("long").alias("refers_to"),
        field("WARC-Target-URI: ([^\r\n]*)").alias("url"), "header", "payload")


def record_bytes(record_type: Column, header: Column, payload: Column) -> Column:
    """A record as it stands in a WARC file; a revisit has no block."""
    block = F.when(record_type == "revisit", F.lit(b"")).otherwise(payload)
    return F.concat(F.encode(header, "UTF-8"), F.lit(b"\r\n"), block, F.lit(b"\r\n\r\n"))
