"""A content-addressed web archive: each payload once, exact WARC headers apart."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"


@dataclass(frozen=True)
class Archive:
    """The two Parquet folders of one archive."""

    headers: str
    payloads: str

    @classmethod
    def at(cls, folder: str) -> Archive:
        return cls(f"{folder}/headers", f"{folder}/payloads")


def base32(hex_digest: Column) -> Column:
    """A hexadecimal digest in upper-case base32 without padding; its length must be a multiple of ten digits."""
    def eight(start: int) -> Column:
        return F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")

    digits = F.concat(*[eight(start) for start in range(1, 41, 10)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _field(name: str, value: Column) -> Column:
    """One header line; nothing for a null value. Line ends inside a value are percent-encoded."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(CRLF)), F.lit(""))


def write_archive(pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z") -> Archive:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) into a new ``folder``.

    Of the records with equal payloads, the one with the smallest page_id is a
    response; the others are revisits that refer to it. Payload bytes are
    stored once under their SHA-256. Writing fails if two payloads share that
    digest but differ in length or SHA-1.

    A null html is an empty payload and a null url leaves out its header line.
    A repeated row is written again with the same record type. An empty table
    gives an empty archive. Other columns are not archived.
    """
    archive = Archive.at(folder)
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(
        "page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"),
        F.sha1(html).alias("sha1"), F.octet_length(html).alias("n_bytes"),
    )
    same = F.struct("sha1", "n_bytes")
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.min(same).alias("least"), F.max(same).alias("most"))
    first = first.select(
        "digest",
        F.when(F.col("least") == F.col("most"), F.col("first_id"))
        .otherwise(F.raise_error(F.lit("two payloads share one digest")).cast("long")).alias("first_id"),
    )

    is_first = F.col("page_id").eqNullSafe(F.col("first_id"))
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _field("WARC-Type", F.when(is_first, "response").otherwise("revisit")),
        _field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "page_id", F.lit(">"))),
        _field("WARC-Date", F.lit(captured)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("sha1")))),
        _field("WARC-Refers-To", F.when(~is_first, F.concat(F.lit("<urn:page:"), "first_id", F.lit(">")))),
        _field("WARC-Profile", F.when(~is_first, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _field("Content-Type", F.lit("text/html")),
        _field("Content-Length", F.when(is_first, F.col("n_bytes")).otherwise(0)),
        F.lit(CRLF),
    )
    rows.drop("html").join(first, "digest").select("page_id", "digest", header.alias("header")).write.parquet(archive.headers)

    payloads = rows.select("digest", "html").dropDuplicates(["digest"])
    payloads.select("digest", F.encode("html", "UTF-8").alias("payload")).write.parquet(archive.payloads)
    return archive


def _verified(payloads: DataFrame) -> Column:
    intact = F.sha2("payload", 256) == F.col("digest")
    return F.when(intact, F.col("payload")).otherwise(F.raise_error(F.lit("a stored payload does not match its digest")).cast("binary"))


def read_records(spark: SparkSession, archive: Archive) -> DataFrame:
    """The archived records: exact ``header``, full ``payload`` and the ``record`` bytes as a WARC file holds them.

    A revisit's record has no body, but its ``payload`` is that of the
    response it refers to. Every payload is checked against its digest.
    """
    payloads = spark.read.parquet(archive.payloads)
    payloads = payloads.select("digest", _verified(payloads).alias("payload"))
    is_revisit = F.col("header").contains(f"WARC-Type: revisit{CRLF}")
    body = F.when(is_revisit, F.encode(F.lit(""), "UTF-8")).otherwise(F.col("payload"))
    end = F.encode(F.lit(CRLF + CRLF), "UTF-8")
    return spark.read.parquet(archive.headers).join(payloads, "digest").select(
        "header", "payload", F.concat(F.encode("header", "UTF-8"), body, end).alias("record")
    )


def record_summary(spark: SparkSession, archive: Archive) -> DataFrame:
    """What the archive says about each page, read from its headers and from the stored payload bytes.

    Digests and lengths are computed once per stored payload, before the join
    that hands them to all records of that payload.
    """
    stored = spark.read.parquet(archive.payloads)
    stored = stored.select("digest", _verified(stored).alias("payload")).select(
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"), base32(F.sha1("payload")).alias("payload_digest")
    )

    def field(pattern: str) -> Column:
        return F.regexp_extract("header", rf"\n{pattern}\r\n", 1)

    return spark.read.parquet(archive.headers).join(stored, "digest").select(
        field("WARC-Record-ID: <urn:page:(-?[0-9]+)>").try_cast("long").alias("page_id"),
        "payload_bytes", "payload_digest",
        field("WARC-Type: ([a-z]+)").alias("record_type"),
        field("WARC-Refers-To: <urn:page:(-?[0-9]+)>").try_cast("long").alias("refers_to"),
    )
