"""Shingling, MinHash signatures and LSH band keys for a batch of texts.

Signatures use one-permutation hashing (Li, Owen and Zhang, 2012): the range of one hash function is
split into bins, and each bin keeps its minimum shingle hash. Empty bins are filled by optimal
densification (Shrivastava, 2017): each follows its own probe sequence, which is the same for all
texts, until it finds a non-empty bin.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from whatif.llm.tasks import lengths_to_offsets, splitmix64_hash


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offset into it."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return hashes[encoded.indices.to_numpy()[is_word]], offsets


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words."""
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes = splitmix64_hash(hashes + word_hashes[offset : offset + len(hashes)])
    return hashes


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with at least one word but
    fewer than ``width`` yields a single shingle.
    """
    word_hashes, offsets = _word_hashes(texts)
    shingles = _hash_shingles(word_hashes, width)
    sets = []
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(shingles[start : end - width + 1])
            sets.append(
                sorted_hashes[
                    np.concatenate(([True], sorted_hashes[1:] != sorted_hashes[:-1]))
                ]
            )
        else:
            sets.append(_hash_shingles(word_hashes[start:end], max(end - start, 1)))
    return sets


def minhash_signatures(sets: Sequence[np.ndarray], n_bins: int) -> np.ndarray:
    """Compute a MinHash signature of ``n_bins`` values for each set.

    Two signatures match in a bin with probability equal to the sets' Jaccard similarity. The
    signature of an empty set is all zeros.
    """
    bin_starts = np.array([(i << 64) // n_bins for i in range(n_bins)], np.uint64)
    set_offsets = lengths_to_offsets([len(shingles) for shingles in sets])
    bin_offsets = np.array(
        [shingles.searchsorted(bin_starts) for shingles in sets], np.int64
    )
    bin_offsets = bin_offsets.reshape(len(sets), n_bins) + set_offsets[:-1, None]
    is_filled = np.diff(bin_offsets, append=set_offsets[1:, None]) > 0
    signatures = np.concatenate([*sets, np.zeros(1, np.uint64)])[
        np.where(is_filled, bin_offsets, -1)
    ]

    rows, bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    probes = np.arange(n_bins, dtype=np.uint64)
    while len(rows):
        probes += np.uint64(n_bins)
        source_bins = (splitmix64_hash(probes) % np.uint64(n_bins)).astype(np.int64)[
            bins
        ]
        found = is_filled[rows, source_bins]
        signatures[rows[found], bins[found]] = signatures[
            rows[found], source_bins[found]
        ]
        rows, bins = rows[~found], bins[~found]
    return signatures


def band_keys(sets: Sequence[np.ndarray], n_bands: int, band_rows: int) -> np.ndarray:
    """Compute each set's LSH bucket keys by hashing each band's index and signature values."""
    bands = minhash_signatures(sets, n_bands * band_rows).reshape(
        len(sets), n_bands, band_rows
    )
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(band_rows):
        keys = splitmix64_hash(keys + bands[:, :, row])
    return keys.view(np.int64)
