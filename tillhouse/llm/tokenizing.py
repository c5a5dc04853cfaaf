"""Batch text encoding with the `tokenizers` library.

Byte-level BPE pre-tokenizes a text into words and encodes each word independently. Most words in a
task are duplicates, so texts are split into segments at pre-tokenizer boundaries and each distinct
segment is encoded once. This gives the same ids as encoding each full text, several times faster.
Other tokenizer types fall back to encoding the full texts.
"""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tillhouse.llm.batches import (
    fixed_size_slices,
    index_ranges,
    lengths_to_offsets,
    get_string_buffers,
    build_string_array,
    slice_by_bytes,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Character class of each UTF-8 byte. The lead bytes C2, E1, E2 and E3 may start whitespace.
_OTHER, _SPACE, _BREAK, _WORD, _SIGN, _WIDE = range(6)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[33:127] = [
    _WORD if chr(code).isalnum() else _SIGN for code in range(33, 127)
]
(
    _BYTE_CLASSES[9:14],
    _BYTE_CLASSES[32],
    _BYTE_CLASSES[0xC3:0xE1],
    _BYTE_CLASSES[0xE4:],
) = (_BREAK, _SPACE, _WIDE, _WIDE)

_PIECES_PER_CALL = 512
_MAX_CACHE_BYTES = 64 << 20
_WHOLE_TEXT_BYTES = 256 << 10


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name).read_text(
        encoding="utf-8"
    )


class BatchEncoder:
    """Encodes texts without truncating, padding or adding special tokens.

    Special token strings in a text are encoded as those tokens unless `specials_as_text` is set.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = specials_as_text
        if isinstance(tokenizer.model, models.BPE):
            # The library's word cache outlives its tokenizer and leaks 4 MB per task in a reused worker.
            tokenizer.model._resize_cache(0)
        self._added = tokenizer.get_added_tokens_decoder()
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._added.items():
            self._token_bytes[token_id] = len(token.content.encode())
        self.id_type = np.min_scalar_type(len(self._token_bytes) - 1)
        self._by_piece = self._keeps_every_byte(vocabulary)
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.from_numpy_dtype(self.id_type)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        if not self._by_piece:
            return self._encode_whole(texts)
        data, offsets = get_string_buffers(texts)
        split_offsets = self._cuts(texts, data, offsets)
        segments = build_string_array(data, split_offsets).dictionary_encode()
        encoded = self._recall(segments.dictionary).take(segments.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(split_offsets, offsets)],
        )

    def _keeps_every_byte(self, vocabulary: dict[str, int]) -> bool:
        """Check for plain byte-level BPE, whose tokens reproduce the input byte for byte."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and all(byte in vocabulary for byte in pre_tokenizer.alphabet())
            and not any(
                t.lstrip or t.rstrip or " " in t.content for t in self._added.values()
            )
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return byte offsets that are word boundaries regardless of the surrounding context."""
        byte_classes = np.frombuffer(
            data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8
        )
        non_whitespace = byte_classes >= _WORD
        is_boundary = np.zeros(len(data) + 1, bool)
        # Split before a word's leading space.
        is_boundary[:-2] = (byte_classes[:-1] == _SPACE) & non_whitespace[1:]
        # Split between an alphanumeric and punctuation, and on both sides of a single line break.
        before_break = non_whitespace[:-1] & (byte_classes[1:] == _BREAK)
        is_boundary[1:-1] |= before_break | (
            (byte_classes[:-1] == _WORD) & (byte_classes[1:] == _SIGN)
        )
        is_boundary[2:-1] |= before_break[:-1] & non_whitespace[2:]
        for token in self._added.values():
            has_token = pc.match_substring(texts, token.content).to_numpy(
                zero_copy_only=False
            )
            is_boundary[
                index_ranges(offsets[:-1][has_token], np.diff(offsets)[has_token])
            ] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _recall(self, segments: pa.Array) -> pa.Array:
        """Look up the token ids of distinct segments, encoding and caching any cache misses."""
        if self._known.nbytes + self._known_ids.nbytes > _MAX_CACHE_BYTES:
            self._known, self._known_ids = self._known[:0], self._known_ids[:0]
        # Build the hash table from the batch's segments, since they are the smaller side.
        segment_indices = pc.index_in(self._known, segments)
        cache_indices = np.full(len(segments), -1)
        cache_indices[segment_indices.drop_null()] = np.flatnonzero(
            segment_indices.is_valid()
        )
        data, offsets = get_string_buffers(segments)
        prefix_classes = _BYTE_CLASSES[
            np.pad(data, (0, 1))[offsets[:-1, None] + [0, 1]]
        ]
        has_leading_space = (
            (prefix_classes[:, 0] == _SPACE)
            & (prefix_classes[:, 1] >= _WORD)
            & (np.diff(offsets) > 1)
        )
        for concatenate in (True, False):
            misses = np.flatnonzero(
                (cache_indices < 0) & (has_leading_space == concatenate)
            )
            cache_indices[misses] = len(self._known) + np.arange(len(misses))
            ids = self._encode_pieces(segments.take(misses), concatenate)
            self._known = pa.concat_arrays([self._known, segments.take(misses)])
            self._known_ids = pa.concat_arrays([self._known_ids, ids])
        return self._known_ids.take(cache_indices)

    def _encode_pieces(self, segments: pa.Array, concatenate: bool) -> pa.Array:
        """Return each segment's token ids. `concatenate` is faster for space-prefixed segments."""
        id_chunks = [np.empty(0, self.id_type)]
        for chunk in fixed_size_slices(len(segments), _PIECES_PER_CALL):
            words = segments[chunk].to_numpy(zero_copy_only=False).tolist()
            (encoding,) = self._tokenizer.encode_batch_fast(
                ["".join(words) if concatenate else words],
                is_pretokenized=not concatenate,
                add_special_tokens=False,
            )
            id_chunks.append(np.array(encoding.ids, self.id_type))
        ids = np.concatenate(id_chunks)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), get_string_buffers(segments)[1]
        )
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            for chunk in slice_by_bytes(texts, _WHOLE_TEXT_BYTES)
        )
        ids_per_text = [np.array(encoding.ids, self.id_type) for encoding in encodings]
        lengths = np.array([len(ids) for ids in ids_per_text], np.int64)
        return np.concatenate(
            [np.empty(0, self.id_type), *ids_per_text]
        ), lengths_to_offsets(lengths)
