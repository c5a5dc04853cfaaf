"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.batches import (
    index_ranges,
    build_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    get_string_buffers,
    build_string_array,
)

_ASCII_WORD_BYTE = np.array([code < 128 and chr(code).isalnum() for code in range(256)])
_WORD_CHARACTER = r"[\pL\pM\pN]"
# Scripts written without spaces between words. Each character is treated as a separate word.
_UNSPACED_CHARACTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
# 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15).astype(np.int64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words, in text order. Text `i` has words `bounds[i]:bounds[i + 1]`."""

    texts: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    byte_spans: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def spans(self) -> np.ndarray:
        """Return each word's start and end offsets within its text, in code points."""
        data, offsets = get_string_buffers(self.texts)
        continuation_positions = np.flatnonzero(data & 0xC0 == 0x80)
        spans = self.byte_spans - np.searchsorted(
            continuation_positions, self.byte_spans
        )
        text_starts = offsets - np.searchsorted(continuation_positions, offsets)
        return spans - text_starts[offsets_to_parent_indices(self.bounds), None]


def spaced_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace and lowercase ASCII letters."""
    data, offsets = get_string_buffers(texts)
    is_word_byte = (data != 32) & ((data < 9) | (data > 13))
    return _tokenize(texts, is_word_byte, offsets, pc.ascii_lower)


def plain_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into runs of Unicode letters and digits, NFKC-normalized and case-folded."""
    data, offsets = get_string_buffers(texts)
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    char_offsets = np.append(
        np.flatnonzero(data[non_ascii_idx] >= 0xC0), len(non_ascii_idx)
    )
    characters = build_string_array(
        data[non_ascii_idx], char_offsets
    ).dictionary_encode()

    def match_characters(pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(characters.dictionary, pattern)
        return matches.to_numpy(zero_copy_only=False)[characters.indices.to_numpy()]

    is_word_byte = _ASCII_WORD_BYTE.take(data)
    is_word_byte[non_ascii_idx] = np.repeat(
        match_characters(_WORD_CHARACTER), np.diff(char_offsets)
    )
    unspaced_idx = np.flatnonzero(match_characters(_UNSPACED_CHARACTER))
    split_offsets = np.concatenate(
        [
            offsets,
            non_ascii_idx[char_offsets[unspaced_idx]],
            non_ascii_idx[char_offsets[unspaced_idx + 1] - 1] + 1,
        ]
    )
    return _tokenize(texts, is_word_byte, split_offsets, _normalize_words)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
    )
    return hashes.view(np.int64)


def hash_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the word n-grams within each text and return the hashes with their per-text offsets."""
    ngram_hashes = hashes[: max(len(hashes) - n + 1, 0)].copy()
    for offset in range(1, n):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    return ngram_hashes[index_ranges(bounds[:-1], counts)], lengths_to_offsets(counts)


def _normalize_words(words: pa.Array) -> pa.Array:
    """NFKC-normalize and case-fold in one Python pass; Arrow neither composes nor folds case."""
    joined = pc.binary_join(
        build_list_array(words.cast(pa.string()), [0, len(words)]), "\n"
    )[0].as_py()
    normalized = unicodedata.normalize("NFKC", joined).casefold()
    return pc.split_pattern(pa.array([normalized]), "\n").values[: len(words)]


def _tokenize(
    texts: pa.Array,
    is_word_byte: np.ndarray,
    split_offsets: np.ndarray,
    normalize: Callable[[pa.Array], pa.Array],
) -> TokenizedTexts:
    """Extract and normalize runs of word bytes, also splitting them at `split_offsets`."""
    data, offsets = get_string_buffers(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(is_word_byte[1:] & is_word_byte[:-1])
    is_boundary[split_offsets] = True
    starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
    ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
    spans = np.stack([starts, ends], axis=1)
    words_and_gaps = build_string_array(data, np.append(spans, len(data)))
    raw_words = words_and_gaps.take(np.arange(0, spans.size, 2)).dictionary_encode()
    normalized = normalize(raw_words.dictionary).dictionary_encode()
    codes = normalized.indices.take(raw_words.indices).to_numpy()
    return TokenizedTexts(
        texts, normalized.dictionary, codes, np.searchsorted(starts, offsets), spans
    )
