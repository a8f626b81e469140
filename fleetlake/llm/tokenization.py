"""Encode full texts to token ids using a ``tokenizers`` file."""

import json
import os
import re
import string
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetlake.llm.batches import sizes_to_offsets, to_list_array

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
CACHE_BYTES = 2**24

# Possible lead bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_PUNCTUATION = b".,!?;:"
_LATIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)
]


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file as text, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text("utf-8")


class Encoder:
    """A faster way to get the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer never merges across the space or newline before a word, or between
    a word and its punctuation. Texts are split into parts at those boundaries, and each distinct
    part is encoded once. With any other tokenizer, texts are encoded without splitting.

    Parts and their ids are cached across calls until they exceed ``cache_bytes``, so small batches
    are as efficient as large ones.
    """

    def __init__(self, tokenizer_json: str, cache_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._added = list(self._tokenizer.get_added_tokens_decoder().values())
        self._by_word = self._keeps_words_apart()
        self._memo_bytes = cache_bytes
        self._forget()

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return a list of uint32 token ids for each text."""
        joined = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        part_offsets = self._cuts(joined, text_offsets)
        buffers = [None, pa.py_buffer(part_offsets), pa.py_buffer(joined)]
        parts = pa.Array.from_buffers(
            pa.large_binary(), len(part_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._ids_of(parts.dictionary).take(parts.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(part_offsets, text_offsets)],
        )

    def _ids_of(self, parts: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct parts, encoding and caching any cache misses."""
        if self._parts.nbytes + self._ids.nbytes > self._memo_bytes:
            self._forget()
        # Looking up the cached entries in ``parts`` builds a far smaller hash table than the reverse.
        part_indices = pc.index_in(self._parts, parts).fill_null(-1).to_numpy()
        cache_indices = np.full(len(parts), -1)
        cache_indices[part_indices[part_indices >= 0]] = np.flatnonzero(
            part_indices >= 0
        )
        cache_misses = parts.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._parts) + np.arange(
            len(cache_misses)
        )
        ids, offsets = array("I"), array("q", [0])
        for part in cache_misses.to_numpy(zero_copy_only=False):
            ids.extend(self._encode_part(part))
            offsets.append(len(ids))
        new_ids = to_list_array(np.asarray(ids, "<u4"), np.asarray(offsets))
        self._parts = pa.concat_arrays([self._parts, cache_misses])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._parts = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _cuts(self, joined: bytes, text_offsets: np.ndarray) -> np.ndarray:
        def match_bytes(byte_set: bytes) -> np.ndarray:
            return np.frombuffer(
                joined.translate(bytes(b in byte_set for b in range(256))), bool
            )

        is_boundary = np.zeros(len(joined) + 1, bool)
        if self._by_word and joined:
            ambiguous_bytes = _WHITESPACE_LEAD_BYTES + bytes(
                token.content.encode()[0] for token in self._added
            )
            word_follows = ~match_bytes(ambiguous_bytes)[1:]
            is_boundary[:-2] = match_bytes(b" \n")[:-1] & word_follows
            is_boundary[text_offsets - 1] = False
            is_boundary[1:-1] |= match_bytes(b"\n")[:-1] & word_follows
            is_boundary[1:-1] |= (
                match_bytes(string.ascii_letters.encode())[:-1]
                & match_bytes(_PUNCTUATION)[1:]
            )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_part(self, part: bytes) -> list[int]:
        """Encode one part. Single words skip pre-tokenization, the tokenizer's main cost."""
        text = part.decode(errors="replace")
        if self._by_word and _LATIN_WORD_PATTERN.fullmatch(text):
            byte_level_text = part.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            return [token.id for token in self._merge(byte_level_text)]
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _keeps_words_apart(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        settings = json.loads(pre_tokenizer.__getstate__()) if pre_tokenizer else {}
        delimiters = set(b" \n" + _PUNCTUATION)
        return (
            self._tokenizer.normalizer is None
            and settings.get("type") == "ByteLevel"
            and settings["use_regex"]
            and not settings["add_prefix_space"]
            and not any(
                token.rstrip or delimiters & set(token.content.encode())
                for token in self._added
            )
        )
