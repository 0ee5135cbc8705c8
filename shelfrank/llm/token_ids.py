"""Tokenize texts with a Hugging Face `tokenizers` vocabulary and pack the token ids as little-endian uint32.

This is the format that training reads. Most words in a corpus repeat, so when the tokenizer allows it, texts are
split at boundaries that no token can cross and each distinct segment is encoded only once.
"""

import json
import re
import string
import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfrank.functions.arrays import to_list_column, offsets
from shelfrank.llm.frames import annotate, read_tokenizer_file, valid_utf8_text

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4

# The byte-level pre-tokenizer always splits before a delimiter that follows an ASCII alphanumeric, and before a space
# that precedes one. It never splits a word of Latin letters, and maps unprintable bytes to code points from U+0100.
_WORD_DELIMITERS = " \n.,;:!?"
_SINGLE_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſ]+")
_UNPRINTABLE_BYTE_MAP = {
    byte: 256 + n
    for n, byte in enumerate(
        b for b in range(256) if b == 32 or not chr(b).isprintable()
    )
}
_REMEMBERED_STRETCHES = 1 << 20
_REMEMBERED_BYTES = 32


def _byte_mask(data: bytes, characters: str) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(chr(byte) in characters for byte in range(256))),
        dtype=bool,
    )


def _respects_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    crosses_boundary = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(_WORD_DELIMITERS)
        for token in config.get("added_tokens", [])
    )
    return (
        bool(is_standard) and not config.get("normalizer") and not any(crosses_boundary)
    )


@dataclass(frozen=True)
class Encoder:
    """Batch text encoder. Splits at word boundaries if `by_word`; `known` is a bounded cache of encoded segments."""

    tokenizer: Tokenizer
    by_word: bool
    known: dict[bytes, bytes]

    @classmethod
    def of(cls, tokenizer_json: str) -> "Encoder":
        """Build an encoder from tokenizer JSON. Texts are encoded whole if tokens could cross word boundaries."""
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(tokenizer, _respects_word_boundaries(json.loads(tokenizer_json)), {})

    def _stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split `texts` and return the flattened segments and the number of segments per text."""
        data = b"".join(texts.to_pylist())
        text_offsets = offsets(pc.binary_length(texts).to_numpy())
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        if self.by_word:
            is_alnum = _byte_mask(data, string.ascii_letters + string.digits)
            is_boundary[1:-1] = is_alnum[:-1] & _byte_mask(data, _WORD_DELIMITERS)[1:]
            is_boundary[:-2] |= _byte_mask(data, " ")[:-1] & is_alnum[1:]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, *map(pa.py_buffer, (boundaries, data))],
        )
        return segments, np.diff(boundaries.searchsorted(text_offsets))

    def _encode(self, segment: bytes) -> bytes:
        if self.by_word and _SINGLE_WORD_PATTERN.fullmatch(segment.decode()):
            pre_token = segment.decode("latin-1").translate(_UNPRINTABLE_BYTE_MAP)
            ids = [token.id for token in self.tokenizer.model.tokenize(pre_token)]
        else:
            ids = self.tokenizer.encode(segment.decode(), add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(segment) <= _REMEMBERED_BYTES:
            self.known[segment] = packed
        return packed

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        if len(self.known) > _REMEMBERED_STRETCHES:
            self.known.clear()
        segments, counts = self._stretches(texts)
        dict_encoded = segments.dictionary_encode()
        get_cached = self.known.get
        unique_segments = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        ids = pa.array(
            [
                get_cached(segment) or self._encode(segment)
                for segment in unique_segments
            ],
            pa.binary(),
        )
        return [
            pc.binary_join(to_list_column(ids.take(dict_encoded.indices), counts), b"")
        ]


def add_token_ids(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize `text` into a binary `ids` column, without adding special tokens. Null and empty texts yield no ids.

    `tokenizer` is the path to a tokenizer JSON file. A special token that appears literally in a text maps to its id.
    """
    encoder = Encoder.of(read_tokenizer_file(tokenizer, DEFAULT_TOKENIZER).decode())
    # Workers reuse broadcast values across tasks, which also preserves the segment cache.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(vars(encoder))
    text = F.coalesce(valid_utf8_text(), F.lit("")).cast("binary")
    return annotate(
        documents, text, "ids binary", lambda: Encoder(**broadcast_state.value), 4 << 20
    )
