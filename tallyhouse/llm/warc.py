"""A content-addressed web archive, from which the original WARC records can be rebuilt byte for byte.

An archive folder contains:

- `payloads/`: deduplicated payloads, keyed and bucketed by SHA-256.
- `headers/`: each record's exact WARC and HTTP header bytes, and the SHA-256 of its payload.
- `manifest.json`: the number of buckets.

Content hashes are computed from the payload bytes, never taken from a header, and verified on every read.
Writing shuffles the distinct payloads once. Reading shuffles only the headers. Later batches append
only new payloads, always before their headers, so a failed write leaves no dangling references.
"""

from __future__ import annotations

import contextlib
import datetime
import json
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    first,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    sha1,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    unhex,
    upper,
    when,
)

from tallyhouse.llm.corpus import let, read_table
from tallyhouse.operators.keyed import null_safe_anti_join
from tallyhouse.operators.skew import HotKeys, skew_join, get_shuffle_partitions
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.scratch import Scratch, freeing_shuffle_files, new_shared_folder

RECORD_END = b"\r\n\r\n"

_HEADERS_SCHEMA = (
    "file string, position long, header binary, sha256 binary, holds_payload boolean"
)
_PAYLOADS_SCHEMA = "sha256 binary, payload binary"
_MANIFEST_FILE = "manifest.json"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _content_hash(payload: Column | str) -> Column:
    return unhex(sha2(payload, 256))


def sha1_base32(payload: Column | str) -> Column:
    """Return the SHA-1 digest in Base32, as used in WARC headers. Every ten hex digits map to eight Base32 characters."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
        return translate(
            concat(*groups),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return let(sha1(payload), hex_to_base32)


def extract_header_field(record_col: str, field_name: str) -> Column:
    """Extract a WARC header field from record or header bytes. Return null if it is missing."""
    fields = decode(
        substring_index(col(record_col).cast("string"), "\r\n\r\n", 1).cast("binary"),
        "ISO-8859-1",
    )
    return nullif(
        regexp_extract(fields, rf"(?i)\r\n{field_name}:[ \t]*([^\r]*)", 1), lit("")
    )


@contextlib.contextmanager
def _temporary_payload_table(spark: SparkSession, path: str) -> Iterator[str]:
    """Temporarily register an external table, since bucketing requires the catalog. Dropping it keeps the files."""
    name = f"tallyhouse_{uuid.uuid4().hex}"
    num_buckets = json.loads(Folder(spark, path).read_text(_MANIFEST_FILE))["buckets"]
    layout = f"USING parquet OPTIONS (compression 'zstd') CLUSTERED BY (sha256) INTO {int(num_buckets)} BUCKETS"
    spark.sql(
        f"CREATE TABLE {name} ({_PAYLOADS_SCHEMA}) {layout} LOCATION :folder",
        {"folder": f"{path}/payloads"},
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_HEADERS_SCHEMA).parquet(f"{path}/headers")


def _append_to_archive(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    """Append new headers and payloads. `payloads` has one `payload` per record; duplicates are combined map-side."""
    spark = headers.sparkSession
    folder = Folder(headers.sparkSession, path)
    if not folder.has(_MANIFEST_FILE):
        folder.create_once(
            _MANIFEST_FILE, json.dumps({"buckets": get_shuffle_partitions(spark)})
        )
    if folder.has("headers"):
        headers = null_safe_anti_join(headers, _read_headers(spark, path))
    distinct_payloads = payloads.groupBy(_content_hash("payload").alias("sha256")).agg(
        first("payload").alias("payload")
    )
    with freeing_shuffle_files(spark), _temporary_payload_table(spark, path) as table:
        distinct_payloads.join(
            spark.table(table), "sha256", "left_anti"
        ).write.insertInto(table)
        headers.write.parquet(f"{path}/headers", mode="append", compression="zstd")


def archive_records(records: DataFrame, path: str) -> None:
    """Append (`file`, `position`, `header`, `payload`) rows, as returned by `read_warc_files`, to an archive.

    Rows that are already archived are skipped. Null payloads are treated as empty. Fails if a complete
    payload doesn't match the SHA-1 declared in its header.
    """
    records = records.withColumn("payload", coalesce("payload", lit(b"")))
    declared_digest = upper(
        regexp_extract(
            extract_header_field("header", "WARC-Payload-Digest"), r"^sha1:(\w{32})$", 1
        )
    )
    is_complete = (
        extract_header_field("header", "WARC-Type") != "revisit"
    ) & extract_header_field("header", "WARC-Truncated").isNull()
    error_message = concat_ws(
        " ", lit("payload digest mismatch in record"), "position", lit("of"), "file"
    )
    is_mismatch = (
        is_complete
        & (declared_digest != "")
        & (declared_digest != sha1_base32("payload"))
    )
    payload_hash = (
        when(is_mismatch, raise_error(error_message))
        .otherwise(_content_hash("payload"))
        .alias("sha256")
    )
    position = col("position").cast("long")
    _append_to_archive(
        records.select(
            "file", position, "header", payload_hash, lit(True).alias("holds_payload")
        ),
        records,
        path,
    )


def _lines(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a header block, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _extract_page_metadata(pages: DataFrame, date: str) -> DataFrame:
    """Compute each page's header metadata, with a `record_id` that is unique even across duplicate rows."""
    metadata = pages.select(
        *("page_id", "url"),
        _content_hash("payload").alias("sha256"),
        sha1_base32("payload").alias("sha1"),
        octet_length("payload").alias("length"),
    )
    duplicate_number = row_number().over(
        Window.partitionBy("page_id", "url", "sha256").orderBy("length")
    )
    record_hash = md5(
        to_json(
            struct(
                "page_id",
                "url",
                "sha256",
                duplicate_number.alias("copy"),
                lit(date).alias("date"),
            )
        )
    )
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return metadata.withColumn("record_id", record_id)


def _build_page_headers(
    metadata: DataFrame, date: str, min_revisit_bytes: int
) -> DataFrame:
    sort_key = struct(col("page_id").isNull().alias("no_id"), "page_id", "record_id")
    pages = skew_join(
        metadata,
        metadata.groupBy("sha256").agg(F.min(sort_key).alias("first")),
        ["sha256"],
        "record_id",
    )
    is_revisit = (col("record_id") != col("first.record_id")) & (
        col("length") >= min_revisit_bytes
    )
    http_header = _lines(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("length")},
    )
    escaped_url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": coalesce(escaped_url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("first.record_id")),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": when(is_revisit, col("first.page_id")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("length")),
    }
    return pages.select(
        lit("pages").alias("file"),
        col("page_id").cast("long").alias("position"),
        concat(_lines("WARC/1.1", fields), http_header).cast("binary").alias("header"),
        "sha256",
        (~is_revisit).alias("holds_payload"),
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime.datetime | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Append one WARC record per (`page_id`, `url`, `html`) row to an archive; other columns are dropped.

    Among pages in this batch that share a payload of at least `min_revisit_bytes`, the lowest id gets a
    response record and the rest get revisit records. Null ids sort last; among duplicate rows, only one
    is the response. Null html becomes an empty payload, long html is never truncated, and a null url
    becomes `about:blank`. The capture time defaults to now.
    """
    date = (
        (captured_at or datetime.datetime.now())
        .astimezone(datetime.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    with Scratch(pages.sparkSession) as scratch:
        _append_to_archive(
            _build_page_headers(
                scratch.materialize(_extract_page_metadata(pages, date)),
                date,
                min_revisit_bytes,
            ),
            pages,
            path,
        )


def _read_verified_payloads(spark: SparkSession, path: str) -> DataFrame:
    with _temporary_payload_table(spark, path) as table:
        payloads = spark.table(table)
    error_message = concat(lit("damaged payload "), F.hex("sha256"))
    hash_matches = _content_hash("payload") == col("sha256")
    return payloads.withColumn(
        "payload",
        when(hash_matches, col("payload")).otherwise(raise_error(error_message)),
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's `file`, `position`, `header`, full `payload` and original bytes (`record`).

    For page revisits, `record` omits the referenced payload. Fails on a corrupt or missing payload.
    """
    headers = _read_headers(spark, path)
    payloads = _read_verified_payloads(spark, path)
    # Handle hot keys outside the bucketed join so that their records are spread across multiple tasks.
    hot_keys = HotKeys.of(headers, ["sha256"])
    is_hot_key = hot_keys.lanes > 1
    bucketed_df = headers.filter(~is_hot_key).join(payloads, "sha256", "left")
    skewed_df = hot_keys.join(
        headers.filter(is_hot_key), payloads.filter(is_hot_key), "header", "left"
    )

    payload = coalesce(
        "payload", raise_error(concat(lit("missing payload "), F.hex("sha256")))
    )
    record = concat(
        "header",
        when(col("holds_payload"), payload).otherwise(lit(b"")),
        lit(RECORD_END),
    )
    joined_df = bucketed_df.unionByName(skewed_df)
    return joined_df.select(
        "file", "position", "header", payload.alias("payload"), record.alias("record")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read back each record's payload size, digest, type and referenced page."""
    path = new_shared_folder(spark, "archive")
    archive_pages(read_table(spark, data_dir, "pages"), path)
    return read_archive(spark, path).select(
        extract_header_field("record", "Page-ID").cast("long").alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32("payload").alias("payload_digest"),
        extract_header_field("record", "WARC-Type").alias("record_type"),
        extract_header_field("record", "Refers-To-Page-ID")
        .cast("long")
        .alias("refers_to"),
    )
