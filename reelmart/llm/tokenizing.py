"""Tokenize text with a pretrained tokenizer file, using a word cache so that most words need only a lookup."""

import hashlib
import json
import os
import struct
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reelmart.errors import LocationError
from reelmart.llm.batches import as_bytes, get_byte_buffer

DEFAULT_FILE = "byte_bpe_50k.json"
ID_BYTES = 4
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 32
WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a ``tokenizers`` file, serialized with the tasks so executors do not need a local copy."""

    name: str
    definition: str = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load the tokenizer at ``path``, or the default byte-level tokenizer from ``TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise LocationError(
                f"Name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_FILE}."
            )
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        return cls(file.stem, file.read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """The tokenizer name plus a content hash, which changes whenever the file does."""
        return (
            f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids in ``pack_ids`` format, without adding special tokens or truncating."""
        return _get_encoder(self.definition).encode(texts)


def pack_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _Encoder:
    """A tokenizer with a bounded word cache. Nothing is evicted, since frequent words are cached before it fills."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_word_splitting(json.loads(definition))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return self._encode_each(as_bytes(texts).tolist())
        data, offsets = get_byte_buffer(texts)
        boundaries = _find_word_boundaries(data, offsets)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        encoded_words = pa.array(
            self._look_up(as_bytes(words.dictionary).tolist()), pa.large_binary()
        )
        ids, id_offsets = get_byte_buffer(encoded_words.take(words.indices))
        return [
            ids[start:end].tobytes()
            for start, end in pairwise(id_offsets[np.searchsorted(boundaries, offsets)])
        ]

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        results = list(map(self._known.get, words))
        for miss_indices in batched(
            [index for index, ids in enumerate(results) if ids is None], WORDS_PER_CALL
        ):
            uncached = [words[index] for index in miss_indices]
            encoded = self._encode_each(uncached)
            for index, ids in zip(miss_indices, encoded):
                results[index] = ids
            if len(self._known) < MAX_CACHED_WORDS:
                self._known.update(
                    entry
                    for entry in zip(uncached, encoded)
                    if len(entry[0]) <= MAX_CACHED_WORD_BYTES
                )
        return results

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        """Encode each text independently, in one single-threaded tokenizer call."""
        strings = [text.decode(errors="replace") for text in texts]
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        ids = pack_ids(encoding.ids)
        offsets = np.searchsorted(encoding.word_ids, range(len(texts) + 1)) * ID_BYTES
        return [ids[start:end] for start, end in pairwise(offsets.tolist())]


# Keep one encoder per worker process so that its cache is reused across tasks.
_get_encoder = lru_cache(maxsize=1)(_Encoder)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: text boundaries, spaces known not to follow whitespace, and commas or periods after a-z.

    Splitting off commas and periods lets a word use the same cache entry with or without trailing punctuation.
    """
    is_split = np.zeros(len(data) + 1, bool)
    previous = data[:-1]
    current = data[1:]
    is_split[1:-1] = (
        (previous >= ord("a"))
        & (previous <= ord("z"))
        & ((current == ord(",")) | (current == ord(".")))
    )
    spaces = np.flatnonzero((current == 0x20) & (previous > 0x20)) + 1
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1, E2 or E3.
    second_last = data.take(spaces - 2, mode="clip")
    third_last = data.take(spaces - 3, mode="clip")
    is_split[
        spaces[(second_last != 0xC2) & ((third_last < 0xE1) | (third_last > 0xE3))]
    ] = True
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _supports_word_splitting(settings: dict) -> bool:
    """Return whether splitting between a word and a following space, comma or period preserves the token ids."""
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not settings.get("normalizer")
        and not any(
            set(" ,.") & set(token["content"]) or token["rstrip"]
            for token in settings["added_tokens"]
        )
    )
