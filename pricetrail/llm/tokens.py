"""Batch tokenization with a cache, so that each distinct word is tokenized once."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from pricetrail.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    build_byte_mask,
    to_list_array,
    chunk_segments,
    to_utf8_buffer,
)

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_MAX_CACHE_BYTES = 32 * 1024 * 1024
_BYTES_PER_CALL = 4096

# Lead bytes of the UTF-8 whitespace characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

# The pattern a byte-level tokenizer uses to split text before applying BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Characters from U+0800 on, except common punctuation. Which of them are letters depends on the
# Unicode version that a library was built with.
_AMBIGUOUS_CHAR_PATTERN = rb"[\xe0\xe1\xe3-\xff]|\xe2[^\x80]"


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A standard byte-level tokenizer starts a new token at every space that precedes a word, so texts
    are split there and token ids are cached per word. Where tiktoken is guaranteed to give the same
    ids, it applies the BPE merges, about twice as fast. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = _starts_tokens_at_spaces(config)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._begins_word = ~build_byte_mask(
            _WHITESPACE_LEAD_BYTES + [token[0] for token in added_tokens]
        )
        fallback_patterns = [_AMBIGUOUS_CHAR_PATTERN, *map(re.escape, added_tokens)]
        self._needs_tokenizer = re.compile(b"|".join(fallback_patterns))
        self._merger = _merger(config["model"]) if self._by_word else None
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, text_offsets = to_utf8_buffer(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[:-2] = (
            (data[:-1] == ord(" ")) & self._begins_word[data[1:]] & self._by_word
        )
        is_word_start[text_offsets - 1] = False
        is_boundary = is_word_start.copy()
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets)
        is_word = is_word_start[chunk_offsets[:-1]]

        indices = np.empty(len(chunks), np.int64)
        indices[is_word] = self._look_up(chunks.filter(is_word))
        indices[~is_word] = len(self._words) + np.arange(len(chunks) - is_word.sum())
        prefix_ids = pa.array(
            map(self._ids_of, chunks.filter(~is_word).to_pylist()), _TOKEN_IDS_TYPE
        )
        ids = pa.concat_arrays([self._word_ids, prefix_ids]).take(indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets)]
        return ids.values.to_numpy(), offsets.astype(np.int64)

    def _ids_of(self, data: bytes) -> np.ndarray:
        # tiktoken is slow or overflows the stack on a single very long word.
        if (
            self._merger
            and len(data) <= _BYTES_PER_CALL
            and not self._needs_tokenizer.search(data)
        ):
            return self._merger.encode_to_numpy(data.decode(), disallowed_special=())
        return np.array(
            self._tokenizer.encode(data.decode(), add_special_tokens=False).ids, "u4"
        )

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.binary()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of ``words``, tokenizing and caching any that are missing."""
        if self._words.nbytes + self._word_ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        num_cached = len(self._words)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        self._words = dict_encoded.dictionary
        data, offsets = to_utf8_buffer(self._words[num_cached:])
        id_arrays = [self._word_ids]
        for chunk in chunk_segments(offsets, _BYTES_PER_CALL):
            word_offsets = offsets[chunk.start : chunk.stop + 1]
            ids = self._ids_of(data[word_offsets[0] : word_offsets[-1]].tobytes())
            token_offsets = sizes_to_offsets(self._token_bytes[ids])
            id_arrays.append(
                to_list_array(
                    ids, np.searchsorted(token_offsets, word_offsets - word_offsets[0])
                )
            )
        self._word_ids = pa.concat_arrays(id_arrays)
        return dict_encoded.indices.to_numpy()[num_cached:]


def _starts_tokens_at_spaces(config: dict) -> bool:
    required_options = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and "merges" in config["model"]
        and required_options.items() <= (config["pre_tokenizer"] or {}).items()
        and not any(map(config["model"].get, unsupported_options))
        and all(
            token["content"].isascii()
            and not (" " in token["content"] or token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _merger(model: dict) -> tiktoken.Encoding | None:
    """Build an equivalent tiktoken encoding if possible. Token ids must increase in merge order."""
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merged_tokens = list(map("".join, pairs))
    # A byte-level vocabulary maps visible Latin-1 bytes to themselves and the rest to U+0100 and up.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 0x100))
    byte_tokens = [
        chr(code)
        for code in range(0x100 + len(remapped_bytes))
        if code not in remapped_bytes
    ]
    ids = [model["vocab"].get(token) for token in byte_tokens + merged_tokens]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    token_bytes = (
        token.translate(byte_decoder).encode("latin-1")
        for token in byte_tokens + merged_tokens
    )
    ranks = dict(zip(token_bytes, ids, strict=True))
    return tiktoken.Encoding(
        "merger", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
