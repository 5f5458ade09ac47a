"""Tokenize batches of texts and extract word features for language identification.

Features are computed once per distinct word, using arrays of code points.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from whatif.llm.tasks import lengths_to_offsets, splitmix64_hash

_OTHER, _MARK, _LETTER = range(3)
_MAX_NGRAM_LENGTH = 4
_MAX_AFFIX_LENGTH = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts.

    A word is a lowercased run of letters and combining marks containing at least one letter.
    ``counts`` holds the word count of each text. For each word, ``starts`` and ``ends`` hold its
    code point offsets in the text and ``entries`` holds its vocabulary id. For each vocabulary
    entry, ``offsets`` holds the start of its code points in ``letters``.
    """

    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    entries: np.ndarray
    letters: np.ndarray
    offsets: np.ndarray

    @property
    def n_entries(self) -> int:
        return len(self.offsets) - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each vocabulary entry."""
        positions = np.arange(len(self.letters)) - np.repeat(
            self.offsets[:-1], np.diff(self.offsets)
        )
        char_hashes = splitmix64_hash(
            self.letters + (positions.astype(np.uint64) << np.uint64(32))
        )
        return (
            np.add.reduceat(char_hashes, self.offsets[:-1])
            if self.n_entries
            else char_hashes
        )


def _build_character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build character class and lowercase lookup tables for the given code points."""
    is_present = np.zeros(code_points.max() + 1, bool)
    is_present[code_points] = True
    class_table = np.full(len(is_present), _OTHER, np.uint8)
    lower_table = np.zeros(len(is_present), np.uint32)
    for code_point in np.flatnonzero(is_present).tolist():
        category = unicodedata.category(chr(code_point))[0]
        class_table[code_point] = {"L": _LETTER, "M": _MARK}.get(category, _OTHER)
        lower_table[code_point] = ord(chr(code_point).lower()[0])
    return class_table, lower_table


def split_words(texts: Sequence[str]) -> TokenizedTexts:
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    class_table, lower_table = _build_character_tables(code_points)
    char_classes = class_table[code_points]
    in_word = char_classes != _OTHER
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]

    word_chars = lower_table[code_points[in_word]]
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(ends - starts)),
        pa.py_buffer(word_chars),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    _, offsets, vocab_chars = encoded.dictionary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(encoded.dictionary) + 1) // 4

    has_letter = np.maximum.reduceat(char_classes, starts) == _LETTER
    starts = starts[has_letter]
    ends = ends[has_letter]
    text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
    counts = np.diff(np.searchsorted(starts, text_starts))
    base_offsets = np.repeat(text_starts[:-1], counts)
    return TokenizedTexts(
        counts,
        starts - base_offsets,
        ends - base_offsets,
        encoded.indices.to_numpy()[has_letter],
        np.frombuffer(vocab_chars or b"", np.uint32, offsets[-1]).astype(np.uint64),
        offsets,
    )


def extract_word_features(
    words: TokenizedTexts, lexicons: Sequence[np.ndarray], hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of vocabulary ids and feature indices for each feature type.

    The first ``2 ** hash_bits`` features are hashed character n-grams, prefixes, suffixes and whole
    words. These are followed by one membership feature per lexicon (a sorted array of word hashes).
    """

    def to_feature_indices(hashes: np.ndarray, feature_type: int) -> np.ndarray:
        return (
            ((hashes + np.uint64(feature_type)) * _HASH_MULTIPLIER)
            >> np.uint64(64 - hash_bits)
        ).view(np.int64)

    starts = words.offsets[:-1]
    ends = words.offsets[1:]
    char_vocab_ids = np.repeat(np.arange(words.n_entries), ends - starts)
    ngram_hashes = np.zeros(len(words.letters) + 1, np.uint64)
    for n in range(1, max(_MAX_NGRAM_LENGTH, _MAX_AFFIX_LENGTH) + 1):
        ngram_hashes = splitmix64_hash(ngram_hashes[:-1] + words.letters[n - 1 :])
        if n <= _MAX_NGRAM_LENGTH:
            ngram_starts = np.flatnonzero(
                char_vocab_ids[: len(ngram_hashes)] == char_vocab_ids[n - 1 :]
            )
            yield char_vocab_ids[ngram_starts], to_feature_indices(
                ngram_hashes[ngram_starts], 0
            )
        if n <= _MAX_AFFIX_LENGTH:
            eligible_ids = np.flatnonzero(ends - starts >= n)
            yield eligible_ids, to_feature_indices(
                ngram_hashes[starts[eligible_ids]], 1
            )
            yield eligible_ids, to_feature_indices(
                ngram_hashes[ends[eligible_ids] - n], 2
            )

    word_hashes = words.hashes()
    yield np.arange(words.n_entries), to_feature_indices(word_hashes, 3)
    for lexicon_index, lexicon in enumerate(lexicons):
        if len(lexicon):
            candidates = lexicon.take(lexicon.searchsorted(word_hashes), mode="clip")
            matched_ids = np.flatnonzero(candidates == word_hashes)
            yield matched_ids, np.full(
                len(matched_ids), (1 << hash_bits) + lexicon_index
            )
