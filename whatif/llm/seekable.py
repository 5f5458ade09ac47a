"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table stores the frame sizes in a skippable frame, so any Zstandard tool can still
decompress the file sequentially.
"""

import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard

from whatif.llm.tasks import lengths_to_offsets

# Magic numbers marking the start of the seek table frame and the end of the file, respectively.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1

# Footer: frame count, flags, magic number. Preceding entries: compressed and decompressed size.
_FOOTER_FORMAT = "<IBI"
_ENTRY_FORMAT = "<II"


def compress_frame(content: bytes, level: int) -> bytes:
    """Compress ``content`` into an independent frame with its own checksum."""
    return zstandard.ZstdCompressor(level=level, write_checksum=True).compress(content)


def build_seek_table(frames: Sequence[bytes]) -> bytes:
    """Build the seek table to append after ``frames``."""
    entries = [
        struct.pack(_ENTRY_FORMAT, len(f), zstandard.frame_content_size(f))
        for f in frames
    ]
    table = b"".join(entries) + struct.pack(
        _FOOTER_FORMAT, len(frames), 0, _SEEKABLE_MAGIC
    )
    return struct.pack("<II", _SKIPPABLE_MAGIC, len(table)) + table


def read_frame_offsets(file: pa.NativeFile) -> list[int]:
    """Return the start offset of each frame, followed by the end offset of the last frame."""
    footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
    footer = file.read_at(struct.calcsize(_FOOTER_FORMAT), max(footer_offset, 0))
    if not footer.endswith(struct.pack("<BI", 0, _SEEKABLE_MAGIC)):
        raise ValueError("the file does not end in a seek table")
    table_bytes = struct.unpack(_FOOTER_FORMAT, footer)[0] * struct.calcsize(
        _ENTRY_FORMAT
    )
    entries = np.frombuffer(
        file.read_at(table_bytes, footer_offset - table_bytes), "<u4"
    )
    return lengths_to_offsets(entries[::2]).tolist()


def read_frame(file: pa.NativeFile, offsets: Sequence[int], frame_index: int) -> bytes:
    """Decompress a single frame without reading the rest of the file."""
    compressed = file.read_at(
        offsets[frame_index + 1] - offsets[frame_index], offsets[frame_index]
    )
    return zstandard.ZstdDecompressor().decompress(compressed)
