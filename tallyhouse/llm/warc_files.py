"""Read and write standard WARC files, to import into and export from a content-addressed archive."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length, substring

from tallyhouse.llm.warc import RECORD_END

_BATCH_BYTES = 8 << 20


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield (header, payload) bytes for each record. The header includes any HTTP headers."""
    while line := stream.readline():
        lines = [line]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError("not a WARC record")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError("a WARC record is cut off")
        is_http = re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header)
        payload_start = re.search(rb"\r?\n\r?\n|\Z", block).end() if is_http else 0
        yield header + block[:payload_start], block[payload_start:]


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            rows, buffered_bytes = [], 0
            records = parse_records(
                gzip.open(stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream
            )
            for position, (header, payload) in enumerate(records):
                rows.append(
                    {
                        "file": file_path,
                        "position": position,
                        "header": header,
                        "payload": payload,
                    }
                )
                if (
                    buffered_bytes := buffered_bytes + len(header) + len(payload)
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one (`file`, `position`, `header`, `payload`) row per record.

    Each file is loaded into a single task, must be under 2 GB on disk, and is decompressed incrementally.
    A malformed file fails the job.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        _parse_files, "file string, position long, header binary, payload binary"
    )


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the output of `read_archive` as WARC files, preserving the original record order within and across files."""
    # The text writer outputs string bytes unchanged and appends the line separator to each row.
    unterminated_record = substring(
        "record", 1, octet_length("record") - len(RECORD_END)
    ).cast("string")
    sorted_records = records.select(
        "file", "position", unterminated_record.alias("value")
    ).orderBy("file", "position")
    sorted_records.select("value").write.text(
        path, compression=compression, lineSep=RECORD_END.decode()
    )
