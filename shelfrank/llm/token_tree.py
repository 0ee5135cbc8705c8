"""Segment tree for updating a document's token count incrementally, without re-encoding the whole text.

Leaves are short runs of whole pre-tokens. No token crosses a pre-token boundary, so leaves are encoded independently
and their counts are additive. Nodes store their subtree's character and token counts, in heap order from index 1.
The text is stored per leaf, so an edit copies only the text that it re-encodes.
"""

from collections.abc import Callable
from itertools import accumulate, pairwise
from operator import add

import regex

# The pre-tokenization pattern used by byte-level BPE tokenizers.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where PRE_TOKEN_PATTERN always splits. Each depends on only one character on either side.
_SAFE_BOUNDARY = regex.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[\p{L}\p{N}])(?=\p{P})")

TokenCounter = Callable[[str], int]


def _split_into_segments(text: str, min_chars: int) -> list[str]:
    """Split `text`, ending each segment at the first safe boundary after `min_chars` characters."""
    segments, start = [], 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY.search(text, start + min_chars)
        stop = boundary.start() if boundary else len(text)
        segments.append(text[start:stop])
        start = stop
    return segments


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build a sum tree in heap order, zero-padding the number of `leaves` to a power of two."""
    level = leaves + [0] * ((1 << max(len(leaves) - 1, 0).bit_length()) - len(leaves))
    heap = level
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        heap = level + heap
    return [0, *heap]


class TokenTree:
    """Segment tree over a text, with character and token counts at every node."""

    def __init__(self, text: str, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self._leaves = [
            text[start:stop]
            for start, stop in pairwise(accumulate(chars[len(chars) // 2 :], initial=0))
        ]

    @classmethod
    def of(cls, text: str, count: TokenCounter, leaf_chars: int) -> "TokenTree":
        """Build a tree by encoding the full text."""
        segments = _split_into_segments(text, leaf_chars)
        return cls(
            text,
            _build_sum_tree(list(map(len, segments))),
            _build_sum_tree(list(map(count, segments))),
        )

    def text(self) -> str:
        """Return the current text, with all edits applied."""
        return "".join(self._leaves)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing `position`, clamped to the text bounds."""
        position = min(max(position, 0), self.chars[1] - 1)
        node = 1
        start = 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def _set_leaf(self, node: int, segment: str, tokens: int) -> None:
        self._leaves[node - len(self._leaves)] = segment
        char_delta = len(segment) - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def replace(
        self, start: int, stop: int, new: str, count: TokenCounter, leaf_chars: int
    ) -> int:
        """Replace the text from `start` to `stop` with `new` and return the number of characters re-encoded.

        The re-encoded leaves cover one extra character on each side, so their outer boundaries remain safe.
        """
        (first, region_start), (last, _) = self._leaf_at(start - 1), self._leaf_at(stop)
        affected = slice(first - len(self._leaves), last + 1 - len(self._leaves))
        old = "".join(self._leaves[affected])
        region = old[: start - region_start] + new + old[stop - region_start :]
        num_slots = last - first + 1
        # Leaves may grow to a few times their target size before splitting, so most edits update only a few paths.
        avg_chars = -(-len(region) // num_slots)
        segments = _split_into_segments(
            region,
            max(avg_chars, leaf_chars) if avg_chars <= 4 * leaf_chars else leaf_chars,
        )
        if len(segments) <= num_slots:
            for node, segment in enumerate(
                segments + [""] * (num_slots - len(segments)), first
            ):
                self._set_leaf(node, segment, count(segment))
        else:
            leaf_entries = list(
                zip(self._leaves, self.tokens[len(self._leaves) :], strict=True)
            )
            leaf_entries[affected] = [(segment, count(segment)) for segment in segments]
            leaves, tokens = map(
                list, zip(*(leaf for leaf in leaf_entries if leaf[0]), strict=True)
            )
            self.chars, self.tokens = _build_sum_tree(
                list(map(len, leaves))
            ), _build_sum_tree(tokens)
            self._leaves = leaves + [""] * (len(self.chars) // 2 - len(leaves))
        return len(region)
