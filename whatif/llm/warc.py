"""Archive web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive has two subdirectories:

- ``bundles``: ``.warc.zst`` files, each ending in a seek table. Records are grouped into
  independent frames, which compress much better than individual records.
- ``index``: a Parquet table that maps each record id to its bundle, its frame and its offset within
  that frame. Fetching a record reads one seek table and one frame.

Tasks write the bundles and Spark commits the index. Bundles not referenced by the index, such as
those orphaned by a lost executor, are not part of the archive.
"""

import base64
import hashlib
import json
import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from whatif.llm.corpus import (
    read_table,
    get_shuffle_partitions,
    prefiltered_join,
    text_or_empty,
)
from whatif.llm.seekable import (
    compress_frame,
    read_frame_offsets,
    read_frame,
    build_seek_table,
)
from whatif.llm.tasks import resolve_filesystem, write_unique_file
from whatif.sources.filesystem import hadoop_path
from whatif.sources.scratch import materialize, scratch_folder

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "bundle": pa.string(),
    }
)

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

# Standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ArchiveSettings:
    """Configuration for writing an archive.

    Payloads smaller than ``min_revisit_bytes`` are never deduplicated. A frame is flushed once it
    holds ``frame_bytes`` of records, and a bundle once it holds ``bundle_bytes`` of compressed
    frames. ``captured_at`` is used as the date of every record because pages have no timestamp.
    """

    min_revisit_bytes: int = 0
    frame_bytes: int = 256 << 10
    bundle_bytes: int = 64 << 20
    level: int = 3
    captured_at: str = "1970-01-01T00:00:00Z"


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page: dict, digest: str) -> str:
    return uuid.uuid5(
        uuid.NAMESPACE_URL, json.dumps([page["page_id"], page["url"], digest])
    ).urn


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _format_record(row: dict, captured_at: str) -> tuple[str, bytes]:
    """Return a page's WARC record id and bytes. Extension fields keep the exact page id and URL."""
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    digest = _payload_digest(payload)
    record_id = _record_id(page, digest)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Source-Page": json.dumps(page),
    }
    if original is None or original == page:
        block += payload
    else:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_record_id(original, digest)}>",
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": captured_at,
            "Refers-To-Page-ID": json.dumps(original["page_id"]),
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return record_id, b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        _BLANK_LINE
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and _payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return json.loads(fields["Source-Page"]) | {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "refers_to": None if is_response else json.loads(fields["Refers-To-Page-ID"]),
        "refers_to_record": (
            None if is_response else fields["WARC-Refers-To"].strip("<>")
        ),
        "payload_bytes": int(_parse_header_fields(http_header)["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _frames(
    rows: Iterable[dict], settings: ArchiveSettings
) -> Iterator[tuple[bytes, list[dict]]]:
    """Yield compressed frames of whole records, each with the index entries for its records."""
    buffer, entries = bytearray(), []
    for row in rows:
        record_id, record = _format_record(row, settings.captured_at)
        entry = {"record_id": record_id, "offset": len(buffer), "length": len(record)}
        entries.append(entry | {"page_id": row["page"]["page_id"]})
        buffer += record
        if len(buffer) >= settings.frame_bytes:
            yield compress_frame(buffer, settings.level), entries
            buffer, entries = bytearray(), []
    if entries:
        yield compress_frame(buffer, settings.level), entries


def _write_bundle(frames: Iterator, bundle_dir: str, max_bytes: int) -> list[dict]:
    """Write the next bundle and return its index entries, or an empty list if no frames remain."""
    bundle_frames, entries, n_bytes = [], [], 0
    for frame, frame_entries in frames:
        entries += [entry | {"frame": len(bundle_frames)} for entry in frame_entries]
        bundle_frames.append(frame)
        n_bytes += len(frame)
        if n_bytes >= max_bytes:
            break
    if not bundle_frames:
        return []
    filename = write_unique_file(
        bundle_dir, ".warc.zst", [*bundle_frames, build_seek_table(bundle_frames)]
    )
    return [entry | {"bundle": filename} for entry in entries]


def _resolve_bundle_folder(spark: SparkSession, archive_dir: str) -> str:
    """Fully qualify the bundle directory so tasks resolve it the way Spark resolves the index."""
    filesystem, path = hadoop_path(spark, f"{archive_dir}/bundles")
    return filesystem.makeQualified(path).toString()


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length`` for each ``record_id``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )


def write_archive(
    pages_df: DataFrame, archive_dir: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Archive pages (``page_id``, ``url``, ``html``) to a new shared directory; return the index.

    Each row produces one record with the UTF-8 HTML as its payload; null HTML is treated as empty.
    Payloads are deduplicated: the page with the largest id is stored as a response record and its
    duplicates as revisit records. Null ids sort lowest, and ties go to the larger URL. Rows that
    match on all three columns each produce an identical record. Records are never split across
    frames. Empty input produces an archive with no bundles. Other columns are ignored.
    """
    bundle_dir = _resolve_bundle_folder(pages_df.sparkSession, archive_dir)
    payload = text_or_empty("html").cast("binary")
    url = F.make_valid_utf8(F.col("url").cast("string"))
    page = F.struct(F.col("page_id").cast("bigint").alias("page_id"), url.alias("url"))
    # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
    hashed_df = pages_df.select(
        F.unhex(F.sha2(payload, 256)).alias("key"),
        page.alias("page"),
        payload.alias("payload"),
    )
    is_dedup_candidate = F.length("payload") >= settings.min_revisit_bytes
    digests_df = materialize(hashed_df.where(is_dedup_candidate).drop("payload"))
    originals_df = materialize(
        digests_df.groupBy("key")
        .agg(F.max("page").alias("original"), F.count("*").alias("n_pages"))
        .where(F.col("n_pages") > 1)
        .drop("n_pages")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _frames(_rows(batches), settings)
        while entries := _write_bundle(frames, bundle_dir, settings.bundle_bytes):
            yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

    records_df = prefiltered_join(
        hashed_df, originals_df, "left", keys_as_in=digests_df
    ).drop("key")
    records_df.mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{archive_dir}/index")
    return read_index(pages_df.sparkSession, archive_dir)


def read_archive(
    spark: SparkSession, archive_dir: str, record_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read an archive's records, optionally filtered to each ``record_id`` in ``record_ids_df``.

    Revisit records have a null ``payload`` but carry the original payload's length and digest, and
    reference its page (``refers_to``) and record (``refers_to_record``). Corrupt data raises an
    error.
    """
    bundle_dir = _resolve_bundle_folder(spark, archive_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, dir_path = resolve_filesystem(bundle_dir)
        for bundle, entries in groupby(_rows(batches), itemgetter("bundle")):
            with filesystem.open_input_file(f"{dir_path}/{bundle}") as file:
                offsets = read_frame_offsets(file)
                for frame_index, frame_entries in groupby(entries, itemgetter("frame")):
                    content = read_frame(file, offsets, frame_index)
                    records = [
                        content[e["offset"] : e["offset"] + e["length"]]
                        for e in frame_entries
                    ]
                    yield pa.RecordBatch.from_pylist(
                        list(map(_parse_record, records)), _RECORD_SCHEMA
                    )

    index_df = read_index(spark, archive_dir)
    if record_ids_df is not None:
        index_df = index_df.join(
            record_ids_df.select("record_id"), "record_id", "left_semi"
        )
    return (
        index_df.select("bundle", "frame", "offset", "length")
        .repartition(get_shuffle_partitions(index_df), "bundle", "frame")
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def archive_pages(spark: SparkSession, data: str, out: str | None = None) -> DataFrame:
    """Archive the ``pages`` table to ``out``, then read it back and return the record metadata."""
    archive_dir = out or scratch_folder(spark)
    write_archive(read_table(spark, data, "pages"), archive_dir)
    return read_archive(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )
