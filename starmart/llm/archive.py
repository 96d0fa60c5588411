"""A content-addressed web archive: payloads are stored once, keyed by SHA-256, separately from record headers.

``store_pages`` builds an archive from a crawl, and ``store_records`` builds one from existing WARC records. In both
cases, joining headers to payloads reconstructs the original records byte for byte.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tasks import workspace
from starmart.llm.warc import (
    payload_digest,
    build_record_header,
    warc_field,
    write_warc,
)
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_FIELD = "Source-Page-ID"
_PRECEDENCE = "struct(page_id IS NULL AS last, page_id, record_id, url)"


class ContentStore:
    """Two Parquet tables under ``path``: ``payloads``, keyed by ``payload_key``, and ``heads``, which references it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def heads(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/heads")

    def payloads(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/payloads")

    def records(self) -> DataFrame:
        """Join each record header to its ``payload``. A missing payload or a digest mismatch fails the job."""
        digest_matches = _payload_key(F.col("payload")) == F.col("payload_key")
        error = F.raise_error(
            F.concat(F.lit("missing or damaged payload "), F.hex("payload_key"))
        )
        joined = lookup_join(self.heads(), self.payloads(), ["payload_key"])
        return joined.withColumn(
            "payload", F.when(digest_matches, F.col("payload")).otherwise(error)
        ).drop("payload_key")

    def export(self, path: str) -> None:
        """Write all records as WARC files into the new folder ``path``, in no particular order."""
        with workspace(self.spark, "export"):
            write_warc(self.records(), path)

    def _fill(self, headers: DataFrame, payloads: DataFrame) -> ContentStore:
        """Write both tables. Payloads are deduplicated by content, so a hash collision raises instead of merging."""
        deduplicated = payloads.distinct().select(
            _payload_key(F.col("payload")).alias("payload_key"), "payload"
        )
        deduplicated.write.parquet(f"{self.path}/payloads", compression="zstd")
        if (
            not self.payloads()
            .groupBy("payload_key")
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            raise ValueError("different payloads have the same digest")
        headers.write.parquet(f"{self.path}/heads", compression="zstd")
        return self


def store_records(records: DataFrame, path: str) -> ContentStore:
    """Store ``read_warc`` rows in the new folder ``path``, keeping duplicates and treating null payloads as empty."""
    payload = F.coalesce("payload", F.lit(b""))
    headers = records.select(
        "archive", "position", "head", _payload_key(payload).alias("payload_key")
    )
    with workspace(records.sparkSession, "store"):
        return ContentStore(records.sparkSession, path)._fill(
            headers, records.select(payload.alias("payload"))
        )


def store_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> ContentStore:
    """Store a record for each row of ``page_id``, ``url`` and ``html`` in the new folder ``path``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id becomes the
    response record and the rest become revisit records. Null ids sort last, and the record id breaks ties.

    A null ``html`` is treated as empty, and a null ``url`` becomes ``about:blank``. Spaces and control characters in
    URLs are percent-encoded. Duplicate rows produce one record, empty input produces an empty store, and other
    columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    metadata = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        _target_uri(F.col("url")).alias("url"),
        F.octet_length(payload).alias("size"),
        _payload_key(payload).alias("payload_key"),
        payload_digest(payload).alias("digest"),
    )
    with workspace(pages.sparkSession, "store") as staging_dir:
        metadata = materialize(
            metadata.distinct().withColumn("record_id", _record_id()),
            staging_dir / "pages",
        )
        originals = (
            metadata.filter(f"size >= {min_revisit_bytes}")
            .groupBy("payload_key")
            .agg(
                F.expr(f"min({_PRECEDENCE}) AS original"),
                F.expr("count(*) AS captures"),
            )
        )
        originals = materialize(
            originals.filter("captures > 1").drop("captures"), staging_dir / "originals"
        )
        headers = _build_page_headers(
            lookup_join(metadata, originals, ["payload_key"]),
            captured_at or datetime.now(UTC),
        )
        payloads = pages.select(payload.alias("payload")).union(
            originals.select(F.lit(b""))
        )
        return ContentStore(pages.sparkSession, path)._fill(headers, payloads)


def list_pages(records: DataFrame) -> DataFrame:
    """Return the ``page_id``, ``url``, ``record_type`` and payload metadata of each response and revisit record.

    ``payload_bytes`` and ``payload_digest`` are computed from the payload. A revisit takes them from the response it
    references, with that response's page id in ``refers_to``; they are null if the response is not in ``records``.
    A mismatch between the computed digest and the header digest fails the job.
    """
    header_fields = {
        "record_type": "WARC-Type",
        "record_id": "WARC-Record-ID",
        "revisited": "WARC-Refers-To",
        "declared": "WARC-Payload-Digest",
        "url": "WARC-Target-URI",
    }
    metadata = materialize(
        records.select(
            warc_field(_PAGE_ID_FIELD).try_cast("bigint").alias("page_id"),
            *(warc_field(field).alias(name) for name, field in header_fields.items()),
            F.octet_length("payload").cast("bigint").alias("size"),
            payload_digest(F.col("payload")).alias("digest"),
        )
    )
    responses = metadata.filter("record_type = 'response'")
    response_lookup = responses.selectExpr(
        "record_id AS revisited", "page_id AS refers_to", "size", "digest"
    )
    revisits = metadata.filter("record_type = 'revisit'").drop("size", "digest")
    resolved_revisits = lookup_join(
        revisits, response_lookup.dropDuplicates(["revisited"]), ["revisited"]
    )
    digest_mismatch = (
        "declared RLIKE '^sha1:[A-Z2-7]{32}$' AND declared <> concat('sha1:', digest)"
    )
    return responses.unionByName(
        resolved_revisits, allowMissingColumns=True
    ).selectExpr(
        "page_id",
        "size AS payload_bytes",
        f"IF({digest_mismatch}, raise_error(concat('wrong payload in ', record_id)), digest) AS payload_digest",
        "record_type",
        "refers_to",
        "url",
    )


def _build_page_headers(pages: DataFrame, captured_at: datetime) -> DataFrame:
    is_revisit = F.expr("coalesce(original.record_id <> record_id, false)")
    warc_date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    header_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        _PAGE_ID_FIELD: F.col("page_id"),
    }
    http_header = F.concat(
        F.lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        "size",
    )
    return pages.select(
        build_record_header(
            header_fields, http_header, F.when(is_revisit, 0).otherwise(F.col("size"))
        ).alias("head"),
        F.when(is_revisit, _payload_key(F.lit(b"")))
        .otherwise(F.col("payload_key"))
        .alias("payload_key"),
    )


def _payload_key(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _record_id() -> Column:
    """Derive a deterministic version 8 UUID from the page id, URL and payload, so it is stable across task retries."""
    digest = F.sha2(F.concat_ws(" ", "page_id", "url", F.hex("payload_key")), 256)
    return F.regexp_replace(
        digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    """Percent-encode spaces and control characters in ``url`` to prevent header injection."""
    unsafe_pattern = r"[\x00-\x20\x7F]"

    def percent_encode(part: Column) -> Column:
        return F.when(
            part.rlike(unsafe_pattern), F.format_string("%%%02X", F.ascii(part))
        ).otherwise(part)

    parts = F.regexp_extract_all(
        url, F.lit(f"{unsafe_pattern}|[^{unsafe_pattern[1:]}+"), 0
    )
    return F.coalesce(
        F.nullif(F.concat_ws("", F.transform(parts, percent_encode)), F.lit("")),
        F.lit("about:blank"),
    )
