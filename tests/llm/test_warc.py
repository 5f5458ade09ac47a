"""Round-trip tests for WARC archives."""

import base64
import hashlib
import struct

import pytest
import zstandard

from tests.llm.support import (
    PAGE_SCHEMA,
    random_words,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows, table
from whatif.llm.warc import ArchiveSettings, archive_pages, read_archive, write_archive

SMALL_FILE_SETTINGS = ArchiveSettings(frame_bytes=3000, bundle_bytes=4000)

# Synthetic test data, including a page and a URL that imitate WARC headers.
EDGE_CASE_PAGES = [
    *[(n, f"http://a.org/{n}", " ".join(random_words(n % 30, 80))) for n in range(40)],
    (41, None, None),
    (42, "", ""),
    (43, "http://é.org/ a\r\nWARC-Type: revisit", "é😀\0\r\n\r\nWARC/1.1\r\n\r\n"),
    (44, "http://long.org/", "long " * 300_000),
    (None, "http://no-id.org/", "twice"),
    *[(45, "http://twice.org/", "twice")] * 2,
    (45, "http://tied.org/", "twice"),
]

COLUMNS = (
    "page_id payload_bytes payload_digest record_type refers_to url payload".split()
)


def expected_records(pages, min_revisit_bytes=0):
    for page_id, url, html in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        duplicates = [page for page in pages if (page[2] or "") == (html or "")]
        canonical_page = max(duplicates, key=lambda page: (page[0] or 0, page[1] or ""))
        if canonical_page[:2] == (page_id, url) or len(payload) < min_revisit_bytes:
            yield page_id, len(payload), digest, "response", None, url, payload
        else:
            yield page_id, len(payload), digest, "revisit", canonical_page[0], url, None


@pytest.fixture
def archive(spark, tmp_path):
    pages_df = with_clashing_columns(
        table(spark, PAGE_SCHEMA, EDGE_CASE_PAGES)
    ).coalesce(2)
    return tmp_path, write_archive(pages_df, str(tmp_path), SMALL_FILE_SETTINGS)


def test_round_trip(spark, large_table_plans, archive):
    records_df = read_archive(spark, str(archive[0]))
    assert_same_rows(
        collect_rows(records_df, *COLUMNS), expected_records(EDGE_CASE_PAGES)
    )
    response_keys = set(
        collect_rows(
            records_df.filter("record_type = 'response'"), "record_id", "page_id"
        )
    )
    revisits_df = records_df.filter("record_type = 'revisit'")
    assert (
        set(collect_rows(revisits_df, "refers_to_record", "refers_to")) <= response_keys
    )


def test_bundles_are_valid_zstandard_with_a_seek_table(archive):
    archive_dir, index_df = archive
    bundle_names = {name for (name,) in collect_rows(index_df, "bundle")}
    assert (
        len(bundle_names) > 2
        and not index_df.filter("frame > 0 AND offset > 0").isEmpty()
    )
    for name in bundle_names:
        compressed = (archive_dir / "bundles" / name).read_bytes()
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(compressed, read_across_frames=True)
            .read()
        )
        n_frames, _, magic = struct.unpack("<IBI", compressed[-9:])
        frame_sizes = struct.unpack(
            f"<{2 * n_frames}I", compressed[-9 - 8 * n_frames : -9]
        )
        assert magic == 0x8F92EAB1 and decompressed.startswith(b"WARC/1.1\r\n")
        assert (sum(frame_sizes[::2]), sum(frame_sizes[1::2])) == (
            len(compressed) - 17 - 8 * n_frames,
            len(decompressed),
        )


def test_indexed_read_decompresses_only_the_target_frame(spark, archive):
    archive_dir, index_df = archive
    target_df = (
        index_df.filter("frame > 0 AND page_id < 40").orderBy("page_id").limit(1)
    )
    bundle_path = archive_dir / "bundles" / target_df.first().bundle
    # Corrupt the first frame and simulate a partial file left by a lost executor.
    bundle_path.write_bytes(bytes(40) + bundle_path.read_bytes()[40:])
    (archive_dir / "bundles" / "unfinished.warc.zst").write_bytes(b"cut")
    assert collect_rows(
        read_archive(spark, str(archive_dir), target_df), "page_id"
    ) == collect_rows(target_df, "page_id")
    with pytest.raises(Exception, match="ZstdError"):
        read_archive(spark, str(archive_dir)).collect()


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    settings = ArchiveSettings(min_revisit_bytes=6)
    write_archive(table(spark, PAGE_SCHEMA, EDGE_CASE_PAGES), str(tmp_path), settings)
    records_df = read_archive(spark, str(tmp_path))
    assert_same_rows(
        collect_rows(records_df, *COLUMNS), expected_records(EDGE_CASE_PAGES, 6)
    )


def test_handles_empty_input(spark, tmp_path):
    assert write_archive(table(spark, PAGE_SCHEMA, []), str(tmp_path)).isEmpty()
    assert read_archive(spark, str(tmp_path)).isEmpty()


def test_archives_sample_pages(spark, small):
    expected = expected_records(
        read_parquet_rows(small, "pages", "page_id", "url", "html")
    )
    assert_same_rows(
        collect_rows(archive_pages(spark, small), *COLUMNS[:5]),
        [row[:5] for row in expected],
    )
