"""Corpus-wide deduplication of runs of consecutive lines, using winnowing.

A window is a minimal run of lines that meets the removal threshold. Winnowing (Schleimer, Wilkerson
and Aiken, 2003) hashes line n-grams and keeps the minimum hash in each window as its fingerprint.
Adjacent windows often share a fingerprint, and two identical runs that meet the threshold are
guaranteed to share at least one.

Only fingerprints are counted across the whole corpus. Each occurrence of a duplicate fingerprint is
expanded in both directions to its surrounding windows. Identical windows are compared only with
their first occurrence, so even very common lines need no pairwise comparison. Overlapping or
adjacent duplicate windows are merged into the runs to remove.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from whatif.llm.corpus import (
    valid_utf8_text,
    document_key,
    wrap_with_key,
    read_table,
    prefiltered_join,
)
from whatif.operators.partitioning import lookup_join, split_by_bloom_filter
from whatif.sources.scratch import materialize

_LINE_FEATURES_TYPE = pa.struct(
    {
        "digests": pa.list_(pa.binary()),
        "words": pa.list_(pa.int32()),
        "prints": pa.list_(
            pa.struct({"fingerprint": pa.int64(), "position": pa.int32()})
        ),
    }
)
_WINDOWS_TYPE = pa.list_(
    pa.struct({"digest": pa.binary(), "start": pa.int32(), "end": pa.int32()})
)
_DEDUP_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed_lines": pa.int32(),
        "removed_runs": pa.list_(
            pa.struct({"first_line": pa.int32(), "last_line": pa.int32()})
        ),
    }
)

_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class LineDedupSettings:
    """Thresholds for removing a duplicate run: at least ``min_lines`` lines or ``min_words`` words.

    A fingerprint covers ``gram_lines`` lines, or the whole window if that is shorter. This does not
    affect the result: smaller values produce fewer fingerprints but more false positives.
    """

    min_lines: int = 3
    min_words: int = 50
    gram_lines: int = 2

    def __post_init__(self):
        if min(self.min_lines, self.min_words, self.gram_lines) < 1:
            raise ValueError(
                "runs and fingerprints have at least one line and one word"
            )


def _find_minimal_windows(
    words: Sequence[int], settings: LineDedupSettings
) -> set[tuple[int, int]]:
    """Return (start, end) of the shortest qualifying runs that start or end at each line."""
    word_offsets = [0, *accumulate(words)]
    windows = set()
    for i, offset in enumerate(word_offsets):
        end = min(
            i + settings.min_lines,
            bisect_left(word_offsets, offset + settings.min_words),
        )
        start = max(
            i - settings.min_lines,
            bisect_right(word_offsets, offset - settings.min_words) - 1,
        )
        if end <= len(words):
            windows.add((i, end))
        if start >= 0:
            windows.add((start, i))
    return windows


def _window_fingerprint(
    digests: Sequence[bytes], start: int, end: int, settings: LineDedupSettings
) -> tuple[int, int]:
    """Return a window's minimum n-gram hash and the position of that n-gram's first line."""
    width = min(settings.gram_lines, end - start)
    return min(
        (xxhash.xxh3_64_intdigest(b"".join(digests[i : i + width])) >> 1, i)
        for i in range(start, end - width + 1)
    )


def winnow(
    text: str, settings: LineDedupSettings
) -> tuple[list[bytes], list[int], list[tuple]]:
    """Return the digest and word count of each non-blank line, and the text's fingerprints."""
    digests, word_counts = [], []
    for line in text.encode().split(b"\n"):
        if tokens := line.split():
            digests.append(xxhash.xxh3_128_digest(b" ".join(tokens)))
            word_counts.append(len(tokens))
    fingerprints = {
        _window_fingerprint(digests, *window, settings)
        for window in _find_minimal_windows(word_counts, settings)
    }
    return digests, word_counts, list(fingerprints)


def _expand_matches(
    digests: list[bytes],
    words: list[int],
    matched: list[int],
    settings: LineDedupSettings,
):
    """Return (digest, start, end) for each window whose fingerprint is at a matched position."""
    matched = set(matched)
    return [
        (xxhash.xxh3_128_digest(b"".join(digests[start:end])), start, end)
        for start, end in _find_minimal_windows(words, settings)
        if _window_fingerprint(digests, start, end, settings)[1] in matched
    ]


def _remove_windows(text: str | None, windows: list[dict] | None) -> tuple:
    """Remove the sorted ``windows`` and return (text, removed line count, removed runs)."""
    if not windows:
        return None, 0, []
    merged = []
    for window in windows:
        if merged and window["start"] <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], window["end"])
        else:
            merged.append([window["start"], window["end"]])
    lines = text.encode().split(b"\n")
    non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
    runs = [
        (non_blank_indices[start], non_blank_indices[end - 1]) for start, end in merged
    ]
    removed_indices = {i for first, last in runs for i in range(first, last + 1)}
    remaining_lines = [line for i, line in enumerate(lines) if i not in removed_indices]
    return b"\n".join(remaining_lines).decode(), len(removed_indices), runs


def _per_row(
    func, return_type: pa.DataType, *columns: Column | str, **kwargs
) -> Column:
    """Apply a row-level function as an Arrow UDF, processing each batch in small chunks."""

    @F.arrow_udf(from_arrow_type(return_type))
    def apply(*batch: pa.Array) -> pa.Array:
        chunks = []
        for offset in range(0, len(batch[0]), _ROWS_PER_BATCH):
            rows = zip(
                *[column.slice(offset, _ROWS_PER_BATCH).to_pylist() for column in batch]
            )
            chunks.append(pa.array([func(*row, **kwargs) for row in rows], return_type))
        return pa.chunked_array(chunks, return_type).combine_chunks()

    return apply(*columns)


def _find_repeated_windows(docs: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return the sorted ``windows`` that have an earlier occurrence, per affected document ``key``."""
    winnowed = _per_row(
        winnow, _LINE_FEATURES_TYPE, valid_utf8_text(), settings=settings
    ).alias("lines")
    line_features = materialize(
        docs.select(document_key(), winnowed).select("key", "lines.*")
    )

    fingerprints = line_features.select("key", F.inline("prints"))
    duplicates = materialize(
        fingerprints.groupBy("fingerprint").count().where(F.col("count") > 1)
    )
    candidates, _ = split_by_bloom_filter(fingerprints, duplicates, "fingerprint")
    positions = lookup_join(candidates, duplicates, ["fingerprint"], "left_semi")
    matched = materialize(
        positions.groupBy("key").agg(F.collect_set("position").alias("matched"))
    )

    expanded = _per_row(
        _expand_matches, _WINDOWS_TYPE, "digests", "words", "matched", settings=settings
    )
    windows = materialize(
        prefiltered_join(line_features, matched).select("key", F.inline(expanded))
    )
    location = F.struct("key", "start")
    first_occurrences = windows.groupBy("digest").agg(
        F.min(location).alias("first"), F.count("*").alias("n")
    )
    duplicate_windows = lookup_join(
        windows, first_occurrences.where(F.col("n") > 1), ["digest"]
    )
    return materialize(
        duplicate_windows.where(location > F.col("first"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("windows"))
    )


def remove_repeated_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove duplicate runs of lines that meet the threshold, keeping the first occurrence.

    Occurrences are ordered by ``doc_id``, then by start line. Lines of ``text`` are compared after
    normalizing whitespace. Blank lines are not compared, and are removed only between two removed
    lines. Adds a ``removed_lines`` count and ``removed_runs``, with zero-based line numbers.

    All rows are kept, even if all their text is removed; null and empty texts are unchanged.
    Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same
    id and text count as one document and get the same result. Empty input returns an empty result.
    Existing ``removed_lines`` and ``removed_runs`` columns are overwritten; others pass through.
    """
    joined = prefiltered_join(
        wrap_with_key(docs), _find_repeated_windows(docs, settings), "left"
    )
    affected_text = F.when(F.col("windows").isNotNull(), valid_utf8_text("row.text"))
    dedup_result = _per_row(
        _remove_windows, _DEDUP_RESULT_TYPE, affected_text, "windows"
    )
    updated_row = (
        F.col("row")
        .withField("text", F.coalesce("edited.text", "row.text"))
        .withField("removed_lines", F.col("edited.removed_lines"))
        .withField("removed_runs", F.col("edited.removed_runs"))
    )
    return (
        joined.withColumn("edited", dedup_result)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def deduplicate_document_lines(spark: SparkSession, data: str) -> DataFrame:
    """Return the deduplicated text and removed line and run counts for each row in ``documents``."""
    cleaned = remove_repeated_lines(
        read_table(spark, data, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("removed_runs", F.size("removed_runs"))
