"""Allow or block URLs using an arbitrarily large list of host and path rules.

Spark writes the rules to a few index files, sorted by 64-bit xxHash. Tasks memory-map the files,
so workers on a machine share one copy and load only the pages they probe. URLs are not shuffled.

File layout: entry count, sorted keys, string offsets, one verdict byte per entry, and string data.
Key matches are verified against the stored string to rule out hash collisions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from whatif.llm.corpus import valid_utf8_text, read_table, text_or_empty
from whatif.llm.tasks import lengths_to_offsets, resolve_filesystem, write_unique_file
from whatif.sources.literals import literal_table
from whatif.sources.scratch import scratch_folder

RULE_SCHEMA = "verdict string, host string, path string"

# Default rules for ``judge_page_urls``.
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Size limit for copying an index to each executor's disk when it is not on a mounted filesystem.
MAX_COPIED_BYTES = 16 << 30

# Lookup result codes. Each host with rules has its own entry, so other hosts skip path lookups.
_ABSENT, _HOST, _ALLOW, _BLOCK = range(4)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SPARK_XXHASH_SEED = 42


@dataclass(frozen=True)
class RuleIndex:
    """Location and metadata of a rule index. Keys are partitioned by ``key % n_files``."""

    folder: str
    n_files: int
    files: dict[int, str]
    n_bytes: int
    longest_host: int
    path_lengths: tuple[int, ...]


class DigestArray:
    """A single memory-mapped index file."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, mode="r")
        n_entries = int(data[:8].view("<i8")[0])
        section_ends = np.cumsum([8, 8 * n_entries, 8 * (n_entries + 1), n_entries])
        _, keys, offsets, self.verdicts, strings = np.split(data, section_ends)
        self.keys = keys.view("<i8")
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(strings)]
        self.strings = pa.Array.from_buffers(pa.large_binary(), n_entries, buffers)

    @staticmethod
    def encode(
        keys: np.ndarray, strings: Sequence[bytes], verdicts: np.ndarray
    ) -> list[bytes]:
        """Serialize entries into the sections of an index file. Entries must be sorted by key."""
        header = np.concatenate(
            [[len(keys)], keys, lengths_to_offsets([len(text) for text in strings])]
        )
        return [
            header.astype("<i8").tobytes(),
            verdicts.astype("u1").tobytes(),
            b"".join(strings),
        ]

    def probe(self, keys: np.ndarray, strings: pa.Array) -> np.ndarray:
        """Look up the verdict for each string, resolving hash collisions with a linear scan."""
        verdicts = np.full(len(keys), _ABSENT, np.uint8)
        positions = np.searchsorted(self.keys, keys)
        ends = np.searchsorted(self.keys, keys, "right")
        while len(pending := np.flatnonzero(positions < ends)):
            is_match = pc.equal(
                self.strings.take(positions[pending]), strings.take(pending)
            )
            matched = pending[is_match.to_numpy(zero_copy_only=False)]
            verdicts[matched] = self.verdicts[positions[matched]]
            positions += 1
        return verdicts


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def build_rule_index(
    rules: DataFrame, index_dir: str | None = None, rules_per_file: int = 500_000
) -> RuleIndex:
    """Write rules (``verdict``, ``host``, ``path``) to a shared directory as sorted digest arrays.

    A null path is treated as empty and matches every path. Rules without a host or verdict are
    ignored, and any verdict other than ``allow`` or ``block`` raises an error. If a rule appears
    with both verdicts, ``block`` takes precedence. A rule never matches if its host contains a
    slash or its non-empty path lacks a leading slash.
    """
    index_dir = index_dir or scratch_folder(rules.sparkSession)
    verdict = F.col("verdict")
    verdict_error = F.raise_error(
        F.concat(F.lit("a rule must allow or block, not "), verdict)
    )
    # Entries concatenate host and path, so the first slash must mark the boundary between them.
    is_valid = F.col("host").rlike(r"\A[^/]+\z") & text_or_empty("path").rlike(
        r"\A(/|\z)"
    )
    rules = rules.filter(verdict.isNotNull() & is_valid).select(
        _ascii_lower(F.col("host")).alias("host"),
        text_or_empty("path").alias("path"),
        F.when(verdict == "allow", _ALLOW)
        .when(verdict == "block", _BLOCK)
        .otherwise(verdict_error)
        .alias("verdict"),
    )
    n_rules, max_host_length, path_lengths = rules.agg(
        F.count("*"), F.max(F.length("host")), F.collect_set(F.length("path"))
    ).first()
    n_files = 1 + n_rules // rules_per_file

    def write_index_file(entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("key")
        keys = entries["key"].to_numpy()
        verdicts = entries["verdict"].to_numpy()
        sections = DigestArray.encode(keys, entries["entry"].to_pylist(), verdicts)
        filename = write_unique_file(index_dir, ".digests", sections)
        n_bytes = sum(map(len, sections))
        return pa.table(
            {"file": entries["file"][:1], "name": [filename], "n_bytes": [n_bytes]}
        )

    written_files = (
        rules.select(F.concat("host", "path").alias("entry"), "verdict")
        .union(rules.select("host", F.lit(_HOST)))
        .groupBy(F.col("entry").cast("binary").alias("entry"))
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("key", F.xxhash64("entry"))
        .withColumn("file", F.pmod("key", F.lit(n_files)))
        .groupBy("file")
        .applyInArrow(write_index_file, "file bigint, name string, n_bytes bigint")
        .collect()
    )
    return RuleIndex(
        index_dir,
        n_files,
        {row.file: row.name for row in written_files},
        sum(row.n_bytes for row in written_files),
        max_host_length or 0,
        tuple(sorted(path_lengths)),
    )


class _RuleMatcher:
    """Finds the longest matching rule for batches of hosts and paths within a task."""

    def __init__(self, index: RuleIndex, use_spark_files: bool):
        def get_local_path(name: str) -> str:
            return (
                SparkFiles.get(name)
                if use_spark_files
                else resolve_filesystem(f"{index.folder}/{name}")[1]
            )

        self.index = index
        self.arrays = {
            file_id: DigestArray(get_local_path(name))
            for file_id, name in index.files.items()
        }

    def _verdicts(self, entries: list[str]) -> list[int]:
        encoded = [entry.encode() for entry in entries]
        digests = [
            xxhash.xxh64_intdigest(entry, _SPARK_XXHASH_SEED) for entry in encoded
        ]
        keys = np.array(digests, np.uint64).view(np.int64)
        strings = pa.array(encoded, pa.large_binary())
        file_ids = keys % self.index.n_files
        verdicts = np.full(len(keys), _ABSENT, np.uint8)
        for file_id, array in self.arrays.items():
            indices = np.flatnonzero(file_ids == file_id)
            verdicts[indices] = array.probe(keys[indices], strings.take(indices))
        return verdicts.tolist()

    def _domains(self, host: str) -> list[str]:
        """Return the host and its parent domains, skipping any longer than the longest rule host."""
        labels = f".{host}"[-self.index.longest_host - 1 :].split(".")[1:]
        return [".".join(labels[n:]) for n in range(len(labels))]

    def match(self, hosts: list[str], paths: list[str]) -> pa.StructArray:
        domains = [
            (row, domain)
            for row, host in enumerate(hosts)
            for domain in self._domains(host)
        ]
        candidates = [
            (row, domain + paths[row][:length])
            for (row, domain), has_rules in zip(
                domains, self._verdicts([domain for _, domain in domains])
            )
            if has_rules
            for length in self.index.path_lengths
            if length <= len(paths[row])
        ]
        rules = [None] * len(hosts)
        verdicts = [None] * len(hosts)
        for (row, rule), verdict in zip(
            candidates, self._verdicts([rule for _, rule in candidates])
        ):
            if verdict >= _ALLOW and len(rule) > len(rules[row] or ""):
                rules[row], verdicts[row] = rule, (
                    "block" if verdict == _BLOCK else "allow"
                )
        columns = [pa.array(rules, pa.string()), pa.array(verdicts, pa.string())]
        return pa.StructArray.from_arrays(columns, ["rule", "verdict"])


def apply_url_rules(
    pages_df: DataFrame,
    index: RuleIndex,
    default: str = "allow",
    copy_index: bool = False,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    A rule matches its host and all subdomains when its path is a prefix of the URL path. The
    longest rule takes precedence, with ties going to the longer host. Unmatched URLs get the
    ``default`` verdict. Null URLs and URLs without ``://`` have an empty host and path and never
    match.

    Rows are evaluated independently, including duplicates and URLs of any length. Empty input
    produces empty output. The four output columns are overwritten if present; others pass through.

    An index on a mounted filesystem is memory-mapped in place unless ``copy_index`` is set.
    Otherwise Spark copies it to the executors; exceeding ``MAX_COPIED_BYTES`` raises ``ValueError``.
    """
    use_spark_files = copy_index or not isinstance(
        resolve_filesystem(index.folder)[0], fs.LocalFileSystem
    )
    if use_spark_files:
        if index.n_bytes > MAX_COPIED_BYTES:
            raise ValueError(
                f"an index of {index.n_bytes} bytes must be on a mounted file system"
            )
        for name in index.files.values():
            pages_df.sparkSession.sparkContext.addFile(f"{index.folder}/{name}")

    @F.arrow_udf("rule string, verdict string")
    def match_rules(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        matcher = _RuleMatcher(index, use_spark_files)
        for hosts, paths in batches:
            yield matcher.match(hosts.to_pylist(), paths.to_pylist())

    url = valid_utf8_text("url")
    parsed_df = pages_df.withColumns(
        {
            "host": _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    return parsed_df.withColumn("rule", match_rules("host", "path")).withColumns(
        {
            "rule": F.col("rule.rule"),
            "verdict": F.coalesce("rule.verdict", F.lit(default)),
        }
    )


def judge_page_urls(
    spark: SparkSession, data: str, rules: DataFrame | None = None
) -> DataFrame:
    """Return the URL verdict for every row of ``pages``, using ``SITE_RULES`` by default."""
    if rules is None:
        rules = literal_table(spark, SITE_RULES, StructType.fromDDL(RULE_SCHEMA))
    verdicts_df = apply_url_rules(
        read_table(spark, data, "pages"), build_rule_index(rules)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, SITE_RULES))}),
parsed AS (
    SELECT row_number() OVER () AS row_no, page_id,
        translate(regexp_extract(coalesce(url, ''), '{_HOST_AND_PATH_PATTERN}', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '{_HOST_AND_PATH_PATTERN}', 2) AS path
    FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (
    PARTITION BY row_no ORDER BY length(r.host || r.path) DESC, length(r.host) DESC) = 1
"""
