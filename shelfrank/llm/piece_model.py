"""SentencePiece vocabulary loading and batched segmentation of words into pieces.

Segmentation uses the Viterbi algorithm: the state after a prefix holds the last piece of its best path and depends
only on that prefix. Sorted order is a depth-first traversal of the words' trie, so each word reuses the states of
its common prefix with the previous word.

For a unigram model, the best path has the highest sum of piece scores. For a BPE model, it is the unique path in
which every pair of adjacent pieces is unchanged when re-encoded in isolation, which is equivalent to running BPE
on the whole word (Berglund and van der Merwe, 2023).
"""

import math
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import sentencepiece

WORD_BOUNDARY_MARKER = "▁"

# Protobuf field numbers and enum values of the SentencePiece model format.
_PIECES = 1
_TRAINER_SPEC = 2
_TYPE = 3
_BYTE_FALLBACK = 35
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
UNIGRAM, BPE = 1, 2
_UNKNOWN_PENALTY = 10

_MAX_CACHED_PAIRS = 500_000


def _read_varint(data: Iterator[int], first_byte: int) -> int:
    return (
        first_byte
        if first_byte < 0x80
        else first_byte & 0x7F | _read_varint(data, next(data)) << 7
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a protobuf message."""
    data = iter(message)
    for first_byte in data:
        field_number, wire_type = divmod(_read_varint(data, first_byte), 8)
        size_or_value = {1: 8, 5: 4}.get(wire_type) or _read_varint(data, next(data))
        yield field_number, (
            bytes(next(data) for _ in range(size_or_value))
            if wire_type
            else size_or_value
        )


def read_model_type(model_proto: bytes) -> int:
    """Return UNIGRAM or BPE. Raises ValueError if the model cannot be applied word by word."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    trainer_spec = {}
    for field_number, message in _fields(model_proto):
        if field_number == _TRAINER_SPEC:
            trainer_spec |= _fields(message)
        elif field_number == _PIECES and dict(_fields(message)).get(_TYPE, _NORMAL) in (
            _USER_DEFINED,
            _UNUSED,
        ):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
    if any(
        re.search(
            f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}", processor.id_to_piece(i)
        )
        for i in range(len(processor))
    ):
        raise ValueError("models with pieces that span words are not supported")
    if trainer_spec.setdefault(_TYPE, UNIGRAM) not in (
        UNIGRAM,
        BPE,
    ) or not trainer_spec.get(_BYTE_FALLBACK):
        raise ValueError("only unigram and BPE models with byte fallback are supported")
    return trainer_spec[_TYPE]


class _MemoDict(dict):
    """A dictionary that computes and caches the values of missing keys."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


class _Piece(NamedTuple):
    """A piece or an out-of-vocabulary character. `follows[text]` is whether piece `text` can precede it under BPE."""

    text: str
    length: int
    ids_backwards: tuple[int, ...]
    score: float
    follows: _MemoDict


class PieceModel:
    """Segments words into pieces, relying on `sentencepiece` for vocabulary loading and text normalisation."""

    def __init__(self, model_proto: bytes, kind: int):
        self.processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        )
        self._kind = kind
        self._scores = {}
        self._byte_ids = {}
        self.surfaces = []
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        ):
            if processor.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                self.surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                self.surfaces.append(processor.decode([piece_id]).encode())
            else:
                self._scores[piece] = processor.get_score(piece_id)
                self.surfaces.append(piece.replace(WORD_BOUNDARY_MARKER, " ").encode())
        self._beginnings = {
            piece[:length]
            for piece in self._scores
            for length in range(2, len(piece) + 1)
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._pieces, self._endings, self._pairs_tried = (
            _MemoDict(self._piece),
            _MemoDict(self._ending),
            0,
        )
        self.parts_pieces = self._parting_pairs()

    def _parting_pairs(self) -> np.ndarray:
        """Build a lookup table of the byte pairs that occur in no piece and so always mark a piece boundary."""
        is_boundary = np.ones((256, 256), dtype=bool)
        is_boundary[:, 0x80:0xC0] = False
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self._scores), dtype=np.uint8
        )
        is_boundary[vocab_bytes[:-1], vocab_bytes[1:]] = False
        return is_boundary

    def _piece(self, text: str) -> _Piece:
        if text in self._scores:
            ids = (self.processor.piece_to_id(text),)
        else:
            ids = tuple(self._byte_ids[byte] for byte in reversed(text.encode()))
        can_follow = _MemoDict(lambda prev_text: self._stay_apart(prev_text, text))
        return _Piece(
            text,
            len(text),
            ids,
            self._scores.get(text, self._unknown_score),
            can_follow,
        )

    def _ending(self, text: str) -> tuple[_MemoDict, list[_Piece], _Piece]:
        """Return the state after `text`: (transitions by character, multi-character suffix pieces, last character)."""
        if len(text) > 1 and text not in self._beginnings:
            return self._endings[text[1:]]
        suffix_pieces = [
            self._pieces[text[start:]]
            for start in range(len(text) - 1)
            if text[start:] in self._scores
        ]
        return (
            _MemoDict(lambda char: self._endings[text + char]),
            suffix_pieces,
            self._pieces[text[-1:]],
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether running BPE on `left + right` yields exactly these two pieces."""
        symbols, scores = list(left + right), self._scores
        pair_scores = [scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
        boundary = len(left) - 1
        self._pairs_tried += 1
        while pair_scores and (best_score := max(pair_scores)) > -math.inf:
            if (index := pair_scores.index(best_score)) == boundary:
                return False
            boundary -= index < boundary
            symbols[index] += symbols.pop(index + 1)
            del pair_scores[index]
            if index:
                pair_scores[index - 1] = scores.get(
                    symbols[index - 1] + symbols[index], -math.inf
                )
            if index < len(pair_scores):
                pair_scores[index] = scores.get(
                    symbols[index] + symbols[index + 1], -math.inf
                )
        return symbols[-1] == right

    def encode_sorted(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened ids and the id count per word. Any order works; sorted input maximises prefix reuse."""
        if self._pairs_tried > _MAX_CACHED_PAIRS:
            self._pieces, self._endings, self._pairs_tried = (
                _MemoDict(self._piece),
                _MemoDict(self._ending),
                0,
            )
        # For each depth of the current trie branch, track the suffix state and the best path's last piece and score.
        num_states = 1 + max(map(len, words), default=0)
        states = [self._endings[""]] * num_states
        last_pieces = [self._pieces[""]] * num_states
        scores = [0.0] * num_states
        ids = array("i")
        offsets = array("q", [0])
        prev_word = ""
        is_bpe = self._kind == BPE
        for word in reversed(words):
            depth = 0
            for prev_char, curr_char in zip(prev_word, word, strict=False):
                if prev_char != curr_char:
                    break
                depth += 1
            for char in word[depth:]:
                depth += 1
                _, suffix_pieces, last_piece = states[depth] = states[depth - 1][0][
                    char
                ]
                if is_bpe:
                    for piece in suffix_pieces:
                        if piece.follows[last_pieces[depth - piece.length].text]:
                            last_piece = piece
                            break
                else:
                    candidates = [
                        (scores[depth - piece.length] + piece.score, piece)
                        for piece in (*suffix_pieces, last_piece)
                    ]
                    scores[depth], last_piece = max(candidates, key=itemgetter(0))
                last_pieces[depth] = last_piece
            while depth:
                ids.extend(last_pieces[depth].ids_backwards)
                depth -= last_pieces[depth].length
            offsets.append(len(ids))
            prev_word = word
        return np.asarray(ids)[::-1], np.diff(offsets)[::-1]
