"""Tokenize full texts using a vocabulary file from the ``tokenizers`` library.

In a DataFrame, token ids are stored as one binary value of little-endian unsigned 32-bit integers.
This avoids per-element overhead in Spark, and readers can decode it with ``numpy.frombuffer``.
"""

import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from corate.llm.batches import offsets

ID_TYPE = np.dtype("<u4")
# Maximum size of each Python worker's cache of token ids by word.
MEMORY_BYTES = 64 << 20
TEXTS_PER_CALL = 64
WORDS_PER_RUN = 100


@dataclass(frozen=True)
class Vocabulary:
    """The path of a tokenizer file readable by every executor, and the end-of-document token id."""

    path: str
    end_id: int

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, appending ``end_id`` to each text.

        Nulls are treated as empty text. No other special tokens, truncation or padding are applied.
        """
        ids, bounds = _get_encoder(self.path).encode(
            texts.cast(pa.string()).fill_null("")
        )
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))


def as_binary(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice of ``ids`` between consecutive ``bounds`` into one binary value."""
    byte_offsets = (bounds * ID_TYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(ids, ID_TYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


class _Encoder:
    """A tokenizer wrapper that caches token ids per word when doing so cannot change the output.

    Byte-level BPE never merges across the end of a letter sequence, or from a visible character
    into whitespace. Splitting a corpus at these boundaries mostly yields a few frequent words.
    """

    def __init__(self, path: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_like_byte_level_bpe(self._tokenizer)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode() for token in added_tokens]
        # A byte-level vocabulary represents each byte as one character.
        token_to_id = self._tokenizer.get_vocab()
        self._n_bytes = np.bincount(
            list(token_to_id.values()), list(map(len, token_to_id))
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets."""
        if not self._by_word:
            ids = self._tokenized(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        content, bounds = _to_bytes_and_offsets(texts)
        can_split = self._safe_cuts(content)
        can_split[bounds] = True
        split_offsets = np.flatnonzero(can_split)
        encoded_words = _to_string_array(content, split_offsets).dictionary_encode()
        ids = self._remembered(encoded_words.dictionary).take(encoded_words.indices)
        first_word_indices = np.searchsorted(split_offsets, bounds)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[first_word_indices].astype(
            np.int64
        )

    def _safe_cuts(self, content: bytes) -> np.ndarray:
        """Return a mask of byte offsets where splitting is guaranteed not to change the tokens."""
        data = np.frombuffer(content, np.uint8)
        is_ascii = data < 0x80
        is_letter = (data | 0x20) - ord("a") < 26
        is_space = (data == ord(" ")) | (data == ord("\n"))
        is_visible = is_ascii & (data > ord(" "))
        # All two-byte UTF-8 characters from U+00C0 onward are also visible.
        is_visible[1:] |= data[:-1] - 0xC3 <= 0xDF - 0xC3
        can_split = np.ones(len(data) + 1, bool)
        can_split[1:-1] = (
            is_visible[:-1] & is_space[1:]
            | is_letter[:-1] & is_ascii[1:] & ~is_letter[1:]
        )
        for token in self._added:
            for match in re.finditer(re.escape(token), content):
                can_split[max(match.start(), 1) : min(match.end() + 1, len(data))] = (
                    False
                )
        return can_split

    def _remembered(self, distinct_words: pa.StringArray) -> pa.ListArray:
        """Return each word's token ids, tokenizing only words missing from this worker's cache."""
        input_indices = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._tokenized_words(uncached_words)])
        ids = self._ids.take(cache_indices)
        # Frequent words tend to be cached first, so evict the newer half.
        while self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return ids

    def _tokenized_words(self, words: pa.StringArray) -> pa.ListArray:
        """Tokenize words, concatenating them where safe to halve the tokenizer's cost per word."""
        content, bounds = _to_bytes_and_offsets(words)
        is_run_boundary = ~self._safe_cuts(content)[bounds]
        is_run_boundary[::WORDS_PER_RUN] = is_run_boundary[-1] = True
        ids = self._tokenized(
            _to_string_array(content, bounds[is_run_boundary])
        ).values.to_numpy()
        token_byte_offsets = offsets(self._n_bytes[ids])
        # Tokens that strip whitespace, or unknown bytes, prevent mapping the ids back to words.
        if token_byte_offsets[-1] != len(content):
            return self._tokenized(words)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_byte_offsets, bounds).astype(np.int32), ids
        )

    def _tokenized(self, texts: pa.StringArray) -> pa.ListArray:
        lengths, ids = [], [np.empty(0, ID_TYPE)]
        for batch in batched(texts.to_pylist(), TEXTS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
            lengths.extend(map(len, encodings))
            ids.append(
                np.fromiter(chain.from_iterable(e.ids for e in encodings), ID_TYPE)
            )
        return pa.ListArray.from_arrays(
            offsets(lengths).astype(np.int32), np.concatenate(ids)
        )


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _Encoder:
    return _Encoder(path)


def _to_bytes_and_offsets(texts: pa.StringArray) -> tuple[bytes, np.ndarray]:
    """Return concatenated UTF-8 bytes and per-string offsets."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][
        : len(texts) + 1
    ]
    return (
        bytes(memoryview(texts.buffers()[2] or b"")[bounds[0] : bounds[-1]]),
        bounds - bounds[0],
    )


def _to_string_array(content: bytes, bounds: np.ndarray) -> pa.StringArray:
    buffers = pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(content)
    return pa.StringArray.from_buffers(len(bounds) - 1, *buffers)


def _splits_like_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    pre_tokenizer_config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    required_config = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    return required_config.items() <= pre_tokenizer_config.items() and not getattr(
        tokenizer.model, "dropout", None
    )
