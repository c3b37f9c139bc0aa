"""Batch text encoding for `tokenizers` tokenizers, with a fast path for plain byte-level BPE."""

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from newsdrift.llm.batches import lengths_to_offsets

# The byte-level BPE pre-tokenization pattern, and the bytes that map to themselves in its vocabularies.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_WORD_CACHE_SIZE = 2**17
_SPACE = ord(" ")
# Lookup table of UTF-8 leading bytes that cannot start a whitespace character.
_STARTS_VISIBLE = (np.arange(256) > _SPACE) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_IDS = pa.list_(pa.uint32())


class Encoder:
    """Batch encoder equivalent to `Tokenizer.encode(text, add_special_tokens=False)` for a JSON tokenizer definition.

    Plain byte-level BPE never merges across a space followed by a visible character. For such tokenizers, texts are
    split at those spaces and each distinct word is encoded only once.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._definition = definition
        self._ranks = _byte_ranks(config)
        # tiktoken is faster, but lacks the added tokens and may use a different Unicode version for newer scripts.
        added_patterns = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self._is_delicate = re.compile("|".join([r"[^\x00-߿]", *added_patterns])).search
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _IDS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets into them. Nulls are treated as empty strings."""
        texts = texts.cast(pa.string()).fill_null("")
        if self._ranks:
            words, word_offsets = _words(texts)
            ids = self._encode_words(words)
        else:
            ids = pa.array(map(self._encode_text, texts.to_pylist()), _IDS)
            word_offsets = np.arange(len(texts) + 1)
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(ids.value_lengths().to_numpy())[word_offsets],
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        encode_fast = self._merger.encode_ordinary
        new_words = dict_array.dictionary[n_cached:].to_numpy(zero_copy_only=False)
        new_ids = [
            self._encode_text(word) if self._is_delicate(word) else encode_fast(word)
            for word in new_words
        ]
        ids = pa.concat_arrays([self._ids, pa.array(new_ids, _IDS)])
        self._words, self._ids = (
            dict_array.dictionary[:_WORD_CACHE_SIZE],
            ids[:_WORD_CACHE_SIZE],
        )
        return ids.take(dict_array.indices[n_cached:])

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def _byte_ranks(config: dict) -> dict[bytes, int]:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order; otherwise return an empty dict."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or "merges" not in model
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    ):
        return {}
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
    alphabet = {chr(byte): byte for byte in _PRINTABLE} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not alphabet.keys() <= model["vocab"].keys():
        return {}
    return {
        bytes(map(alphabet.get, token)): model["vocab"][token]
        for token in [*alphabet, *merged_tokens]
    }


def _words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts before each space followed by a visible character. Return the words and per-text word offsets."""
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    buffer = texts.buffers()[2][offsets[0] : offsets[-1]]
    data = np.frombuffer(buffer, np.uint8)
    offsets = offsets - offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(data[1:])] = (data[:-1] == _SPACE) & _STARTS_VISIBLE.take(
        data[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), buffer
    ), np.searchsorted(boundaries, offsets)
