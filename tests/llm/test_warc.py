from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tallyhouse.llm.warc import (
    archive_pages,
    archive_records,
    archived_pages,
    read_archive,
)
from tallyhouse.llm.warc_files import parse_records, read_warc_files, write_warc_files
from tallyhouse.sources.constants import create_literal_df
from tests.llm.samples import sort_rows, with_clashing_columns
from tests.samples import largest_task_share, collect_sorted

PAGE_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_PAGES = [
    (3, "http://example.org/a", "<p>same</p>"),
    (1, "http://example.org/b\r\nWARC-Type: forged", "<p>same</p>"),
    (None, "http://example.org/c", "<p>same</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "http://example.org/é", "é🎉\r\n\r\nWARC/1.1\r\nPage-ID: 9\r\n\r\n"),
    (7, "http://example.org/twice", "<p>twice</p>"),
    (7, "http://example.org/twice", "<p>twice</p>"),
    (8, "http://example.org/long", "<br>" * 500_000),
]


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(block: bytes, *fields: bytes) -> bytes:
    return b"\r\n".join(
        [
            b"WARC/1.0",
            *fields,
            b"content-length:  %d" % len(block),
            b"",
            block,
            b"",
            b"",
        ]
    )


def response(payload: bytes, digest_of: bytes | None = None) -> bytes:
    digest = b"WARC-Payload-Digest: sha1:" + sha1(digest_of or payload).encode()
    fields = (
        b"WARC-Type: response",
        digest,
        b"X-Odd:\t\xff",
        b"Content-Type: application/http; msgtype=response",
    )
    return record(b"HTTP/1.1 200 OK\r\nServer: made up\r\n\r\n" + payload, *fields)


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_first_page_per_payload_is_response_and_duplicates_are_revisits(
    spark, tmp_path, pages
):
    pages_df = with_clashing_columns(
        create_literal_df(spark, pages, PAGE_SCHEMA), "payload sha256 header first"
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sort_rows(pages):
        payload = (html or "").encode()
        record_type = "revisit" if payload in first_id_by_payload else "response"
        expected.append(
            (
                page_id,
                len(payload),
                sha1(payload),
                record_type,
                first_id_by_payload.get(payload),
            )
        )
        first_id_by_payload.setdefault(payload, page_id)
    assert collect_sorted(archived_pages(spark, str(tmp_path))) == sort_rows(expected)


def test_page_records_are_valid_and_small_payloads_have_no_revisit_records(
    spark, tmp_path
):
    archive_pages(
        create_literal_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA),
        str(tmp_path / "archive"),
        min_revisit_bytes=12,
    )
    warc_bytes = b"".join(
        row.record for row in read_archive(spark, str(tmp_path / "archive")).collect()
    )
    records = parse_records(io.BytesIO(warc_bytes))
    parsed = [
        (dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())), payload)
        for header, payload in records
    ]
    responses = {
        fields["WARC-Record-ID"]: payload
        for fields, payload in parsed
        if fields["WARC-Type"] == "response"
    }
    assert len(parsed) == 9 and len(responses) == 8
    for fields, _ in parsed:
        payload = responses[fields.get("WARC-Refers-To", fields["WARC-Record-ID"])]
        assert fields["WARC-Payload-Digest"] == f"sha1:{sha1(payload)}"


def test_overlapping_batches_round_trip_exactly_and_deduplicate_payloads(
    spark, tmp_path
):
    binary_payload = bytes(range(256)) + b"\r\n\r\n"
    first_records = [
        record(b"software: test", b"WARC-Type: warcinfo"),
        response(binary_payload),
    ]
    second_records = [response(binary_payload), response(b"")]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(b"".join(first_records))
    (tmp_path / "in/b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_records))
    )
    for batch_path in ("in/a.warc", "in"):
        archive_records(
            read_warc_files(spark, str(tmp_path / batch_path)),
            str(tmp_path / "archive"),
        )
    write_warc_files(
        read_archive(spark, str(tmp_path / "archive")), str(tmp_path / "out")
    )
    output_bytes = b"".join(
        gzip.decompress(path.read_bytes())
        for path in sorted(tmp_path.glob("out/part-*"))
    )
    assert output_bytes == b"".join(first_records + second_records)
    payloads = pq.read_table(tmp_path / "archive/payloads")["payload"].to_pylist()
    assert sorted(payloads) == [b"", binary_payload, b"software: test"]
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_rejects_digest_mismatch_and_truncated_record(spark, tmp_path):
    # These records are intentionally corrupted.
    (tmp_path / "false.warc").write_bytes(response(b"payload", digest_of=b"another"))
    with pytest.raises(PySparkException, match="digest mismatch"):
        archive_records(
            read_warc_files(spark, str(tmp_path / "false.warc")),
            str(tmp_path / "archive"),
        )
    with pytest.raises(ValueError, match="cut off"):
        list(parse_records(io.BytesIO(response(b"payload")[:-6])))


@pytest.mark.parametrize(
    ("payloads", "complaint"),
    [([b"changed"], "damaged payload"), ([], "missing payload")],
)
def test_read_fails_on_corrupt_or_missing_payload(spark, tmp_path, payloads, complaint):
    archive_pages(
        create_literal_df(spark, EDGE_CASE_PAGES[:1], PAGE_SCHEMA), str(tmp_path)
    )
    (file,) = (
        path
        for path in tmp_path.glob("payloads/part-*")
        if pq.read_metadata(path).num_rows
    )
    pq.write_table(
        pq.read_table(file)[: len(payloads)].set_column(
            1, "payload", pa.array(payloads, pa.binary())
        ),
        file,
    )
    file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(PySparkException, match=complaint):
        read_archive(spark, str(tmp_path)).collect()


def test_read_uses_bucketed_scan_and_distributes_skewed_payload(
    untuned, tmp_path, capsys
):
    pages = [
        (page_id, "http://example.org", f"<p>{max(page_id, 0)}</p>")
        for page_id in range(-1000, 500)
    ]
    archive_pages(create_literal_df(untuned, pages, PAGE_SCHEMA), str(tmp_path))
    records_df = read_archive(untuned, str(tmp_path))
    records_df.explain()
    assert "Bucketed: true" in capsys.readouterr().out
    assert records_df.count() == 1500 and largest_task_share(records_df) < 0.25
