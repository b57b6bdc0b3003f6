"""Tokenize texts with the ``tokenizers`` library, deduplicating and caching words.

Byte-pair encoding never merges across word boundaries, so texts are split into words and
dictionary-encoded. Only words missing from the worker's cache are passed to the tokenizer.
"""

from __future__ import annotations

import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallytrace.llm.arrays import flatten_lists, flatten_utf8

# Per-worker size limit for cached words and token IDs. Frequent words appear early, before the cache fills.
CACHE_BYTES = 16 << 20

_WORDS_PER_CALL = 1024

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# ASCII and Latin-1 letters, and a pattern matching words made up only of those letters.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = rf"\A ?[{_PLAIN_LETTERS}]+\z"

_PROBE_TEXT = f"It's  2 o'clock,\n\n  São Paulo:\tvotes  counted... \r\nΟΔΟΣ é\n{_PLAIN_LETTERS} CamelCase "


class WordwiseEncoder:
    """Produces the same token IDs as ``tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Raises ``ValueError`` if a check on a probe text shows that tokens span word boundaries.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._spelling = {
            ord(letter): self._as_model_reads(letter) for letter in _PLAIN_LETTERS
        }
        self._spelling[ord(" ")] = self._as_model_reads(" a").removesuffix(
            self._spelling[ord("a")]
        )

        # The library splits on added tokens first, so keep them intact along with their leading whitespace.
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._begins_word = _build_byte_mask(
            {*range(33, 256)}
            - {*_UNICODE_SPACE_LEAD_BYTES, *(text.encode()[0] for text in added_tokens)}
        )
        self._ends_word = _build_byte_mask(
            {*string.punctuation.encode()} - {*"".join(added_tokens).encode()}
        )
        self._is_letter = _build_byte_mask({*string.ascii_letters.encode()})

        probe = " ".join([*added_tokens, _PROBE_TEXT])
        if (
            self.encode(pa.array([probe]), 0)[0][:-1].tolist()
            != self._whole([probe])[0]
        ):
            raise ValueError("the tokenizer does not encode each word by itself")

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with ``eos_id`` after each text, and the offsets of the texts."""
        data, text_offsets = flatten_utf8(texts)
        word_offsets = self._cuts(data, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids, word_token_offsets = flatten_lists(
            self._ids_of(words.dictionary).take(words.indices)
        )
        text_token_offsets = word_token_offsets[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return np.insert(
            ids, text_token_offsets[1:], eos_id
        ), text_token_offsets + np.arange(len(text_token_offsets))

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split the texts into words.

        Splits fall between texts, before a word's leading space, on both sides of its leading newline,
        and before its trailing punctuation.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        separators = separators[
            self._begins_word[data[separators + 1]] & ~is_boundary[separators + 1]
        ]
        is_boundary[separators] = is_boundary[
            separators[data[separators] == ord("\n")] + 1
        ] = True
        before_punctuation = np.flatnonzero(self._ends_word[data[1:]])
        is_boundary[
            before_punctuation[self._is_letter[data[before_punctuation]]] + 1
        ] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of distinct words, tokenizing only cache misses.

        The hash table is built on ``words`` and probed with the larger cache, which keeps the build cheap.
        """
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[np.asarray(matches.drop_null())] = np.flatnonzero(
            matches.is_valid()
        )
        is_new = cache_indices < 0
        new_words = words.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))

        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *map(self._tokenized, batches)])
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _tokenized(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words. A plain word is a single pre-token, so it goes directly to the model at a third of the cost."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        tokenize = self._tokenizer.model.tokenize
        fallback_ids = iter(self._whole(words.filter(pc.invert(is_plain)).to_pylist()))
        ids = [
            (
                [token.id for token in tokenize(word.translate(self._spelling))]
                if plain
                else next(fallback_ids)
            )
            for word, plain in zip(np.asarray(words), np.asarray(is_plain))
        ]
        return pa.array(ids, self._ids.type)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _as_model_reads(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        )


class BroadcastEncoder:
    """Reads a tokenizer file once and broadcasts it, so executors do not need a local copy.

    Python workers reuse broadcast values across tasks, which also preserves the encoder's cache.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        # Fail fast on an incompatible tokenizer, before any task starts.
        WordwiseEncoder(definition)
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """See ``WordwiseEncoder.encode``."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            # Spark already runs one worker per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = WordwiseEncoder(worker_state["definition"])
        return worker_state["encoder"].encode(texts, eos_id)


def _build_byte_mask(byte_values: set[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
