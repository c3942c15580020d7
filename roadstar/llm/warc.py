"""Content-addressed archive of web records.

An archive is two tables under one folder: ``payloads`` holds each distinct
payload once under its SHA-256 digest, ``headers`` holds the exact WARC header
of every record with the digest of its payload.  Reading joins the two, checks
each payload against its digest and gives the original records back.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.storage import stored

PAYLOADS = "payloads"
HEADERS = "headers"
END = "\r\n\r\n"


def _header(kind: Column, refers_to: Column) -> Column:
    """The WARC/1.1 header of a record, without the empty line that ends it."""

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)  # null, and then left out, if the value is null

    return F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        field("WARC-Type", kind),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
        field("WARC-Date", F.col("captured")),
        field("WARC-Target-URI", F.regexp_replace("url", "[\r\n]", "")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), refers_to, F.lit(">"))),
        F.when(refers_to.isNotNull(), F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        field("Content-Length", F.when(kind == "revisit", F.lit(0)).otherwise(F.col("n_bytes")).cast("string")),
    )


def write_archive(
    pages: DataFrame, path: str, revisit_bytes: int = 100, captured: str = "1970-01-01T00:00:00Z"
) -> None:
    """Archive ``pages`` (page_id, url, html) under ``path``, one record per row.

    The payload is the html in UTF-8; a null html is an empty payload, a null
    url leaves the target out.  Of the records with equal payloads of at least
    ``revisit_bytes``, those with the smallest page_id are responses and the
    others revisits that refer to it; a record without a page_id refers to it
    too.  Shorter payloads are stored once as well, but all their records are
    responses.  Other columns are not archived.  Only payloads that occur
    several times are shuffled.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("n_bytes")
    )
    groups = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    repeated = stored(groups.where("n > 1").select("digest", "first_id"), "repeated-payloads")

    known = rows.select("page_id", "url", "digest", "n_bytes").join(repeated, "digest", "left")
    revisits = F.col("first_id").isNotNull() & (F.col("n_bytes") >= revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    kind = F.when(revisits, "revisit").otherwise("response")
    refers_to = F.when(revisits, F.col("first_id"))
    known = known.withColumn("captured", F.lit(captured))
    known.select(
        "page_id",
        "digest",
        kind.alias("record_type"),
        refers_to.alias("refers_to"),
        _header(kind, refers_to).alias("header"),
    ).write.mode("errorifexists").parquet(f"{path}/{HEADERS}")

    bodies = rows.select("page_id", "digest", "payload")
    once = bodies.join(repeated, "digest", "left_anti").select("digest", "payload")
    several = bodies.join(repeated, "digest").where(F.col("page_id").eqNullSafe(F.col("first_id")))
    several.dropDuplicates(["digest"]).select("digest", "payload").unionByName(once).write.option(
        "compression", "zstd"
    ).parquet(f"{path}/{PAYLOADS}")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: page_id, record_type, refers_to, header, payload, payload_bytes, payload_digest.

    Revisits get the payload that they refer to.  The digest is computed from
    the stored bytes; reading stops if it isn't the one they were stored under.
    """
    bodies = spark.read.schema("digest string, payload binary").parquet(f"{path}/{PAYLOADS}")
    computed = F.sha2("payload", 256)
    bodies = bodies.select(
        "digest",
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(computed == F.col("digest"), computed)
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("string"))
        .alias("payload_digest"),
    )
    return spark.read.parquet(f"{path}/{HEADERS}").join(bodies, "digest").drop("digest")


def write_warc_files(records: DataFrame, path: str, records_per_file: int = 50_000) -> None:
    """Write the records of ``read_archive`` as gzipped WARC files for other tools; revisits have no payload there."""
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    whole = F.concat(F.col("header").cast("binary"), F.lit(END.encode()), body).cast("string")
    writer = records.select(whole.alias("value")).write.option("lineSep", END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", records_per_file).text(path)


def _parse(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import gzip

    for frame in files:
        for content in frame["content"]:
            data, at, rows = gzip.decompress(content), 0, []
            while at < len(data):
                end = data.index(END.encode(), at)
                header = data[at:end].decode()
                length = int(header.rpartition("Content-Length: ")[2].split("\r\n")[0])
                rows.append((header, data[end + 4 : end + 4 + length]))
                at = end + 4 + length + 4
            yield pd.DataFrame(rows, columns=["header", "payload"])


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """(header, payload) of each record in the gzipped WARC files under ``path``, found by their stated lengths."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInPandas(_parse, "header string, payload binary")
