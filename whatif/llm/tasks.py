"""Python worker utilities for chunking Arrow batches and accessing shared storage."""

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

# Intermediate arrays use roughly 20 times as much memory as the input text.
CHUNK_BYTES = 1 << 20


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``max_bytes``. Texts are never split; nulls become empty."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1).tolist(),
        len(texts),
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts.slice(start, end - start).fill_null("")
    # Workers are reused across tasks, and Arrow's pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow filesystem and a path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def write_unique_file(output_dir: str, suffix: str, chunks: Iterable[bytes]) -> str:
    """Write a file with a name that is unique across task attempts, and return the name.

    The file is only referenced once Spark commits the task's output, so orphaned files from lost
    executors are never read.
    """
    filesystem, dir_path = resolve_filesystem(output_dir)
    filesystem.create_dir(dir_path)
    filename = f"{uuid.uuid4().hex}{suffix}"
    with filesystem.open_output_stream(
        f"{dir_path}/{filename}", compression=None
    ) as file:
        for chunk in chunks:
            file.write(chunk)
    return filename
