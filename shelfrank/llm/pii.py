"""Finding and masking personal data: e-mail addresses, IP addresses, card numbers and phone numbers.

A character-level BiLSTM-CRF reads every text in full. Matches of the strict patterns always count; the tagger
adds what they miss, such as a mistyped card number, a phone without country code or a disguised address.
"""

import random
import re
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import tagger
from shelfrank.llm.frames import annotate, bounded_sample, valid_utf8_text
from shelfrank.llm.pii_patterns import (
    PII_KINDS,
    Span,
    generate_synthetic_value,
    find_pattern_spans,
)
from shelfrank.params import require_at_least

SPANS_TYPE = "array<struct<kind: string, start: int, stop: int, by_pattern: boolean>>"

# Length of a training window in characters. Windows are resampled for every training step.
_EXAMPLE_WINDOW_CHARS = 96


def _label_row(row: dict) -> tuple[str, bytes, list[Span]]:
    """Return the text, per-character tags and spans of a sampled row."""
    text = row["text"]
    if "spans" in row:
        labelled_spans = [
            (span["kind"], span["start"], span["stop"])
            for span in row["spans"] or []
            if span
        ]
        spans = [
            span for span in labelled_spans if span[0] in PII_KINDS and None not in span
        ]
    else:
        spans = list(find_pattern_spans(text, checksums=False))
    tags = np.zeros(len(text), dtype=np.uint8)
    for kind, start, stop in spans:
        tags[start:stop] = 1 + PII_KINDS.index(kind)
    return text, tags.tobytes(), spans


def _insert_synthetic_value(
    excerpt: str, tags: bytes, rng: random.Random
) -> tuple[str, bytes]:
    """Augment an example by inserting a synthetic value between two words or at either end."""
    kind, value = generate_synthetic_value(rng)
    positions = [
        0,
        len(excerpt),
        *(
            match.end()
            for match in re.finditer(r"\s", excerpt)
            if not tags[match.start()]
        ),
    ]
    pos = rng.choice(positions)
    suffix = rng.choice([" ", " ", " ", ". ", ", ", ".\n", "!! ", "*** "])
    prefix = " " if pos and not excerpt[pos - 1].isspace() else ""
    suffix = suffix if pos < len(excerpt) else suffix.strip()
    new_tags = (
        bytes(len(prefix))
        + bytes([1 + PII_KINDS.index(kind) if kind else 0]) * len(value)
        + bytes(len(suffix))
    )
    window = slice(
        start := max(
            pos + len(new_tags) + rng.randint(0, 30) - _EXAMPLE_WINDOW_CHARS, 0
        ),
        start + _EXAMPLE_WINDOW_CHARS,
    )
    return (excerpt[:pos] + prefix + value + suffix + excerpt[pos:])[window], (
        tags[:pos] + new_tags + tags[pos:]
    )[window]


def _generate_examples(
    sample: list[tuple[str, bytes, list[Span]]], rng: random.Random
) -> Iterator[tuple[str, bytes]]:
    """Yield (window, tags) indefinitely: windows around spans, random windows, and synthetically augmented ones."""
    labelled_spans = [
        (text, tags, start, stop)
        for text, tags, spans in sample
        for _, start, stop in spans
    ]

    def sample_window() -> tuple[str, bytes]:
        text, tags, _ = rng.choice(sample)
        start = rng.randint(0, max(len(text) - _EXAMPLE_WINDOW_CHARS, 0))
        return (
            text[start : start + _EXAMPLE_WINDOW_CHARS],
            tags[start : start + _EXAMPLE_WINDOW_CHARS],
        )

    while True:
        if labelled_spans:
            text, tags, start, stop = rng.choice(labelled_spans)
            start = max(rng.randint(*sorted((stop - _EXAMPLE_WINDOW_CHARS, start))), 0)
            yield text[start : start + _EXAMPLE_WINDOW_CHARS], tags[
                start : start + _EXAMPLE_WINDOW_CHARS
            ]
        yield sample_window()
        yield _insert_synthetic_value(*sample_window(), rng)
        yield from (
            _insert_synthetic_value(
                *_insert_synthetic_value(*sample_window(), rng), rng
            )
            for _ in range(3)
        )


def train_tagger(rows: list[dict], hidden: int, steps: int) -> tagger.Weights:
    """Train the tagger on rows with a `text` and optional `spans`."""
    sample = sorted(map(_label_row, rows or [{"text": __doc__}]))
    rng = random.Random(0)
    windows, tags = np.zeros(
        (2, steps * tagger.BATCH, _EXAMPLE_WINDOW_CHARS), dtype=np.uint8
    )
    for row, (excerpt, excerpt_tags) in enumerate(
        islice(_generate_examples(sample, rng), len(windows))
    ):
        cols = slice(
            start := rng.randint(0, _EXAMPLE_WINDOW_CHARS - len(excerpt)),
            start + len(excerpt),
        )
        windows[row, cols], tags[row, cols] = tagger.encode_symbols(
            excerpt
        ), np.frombuffer(excerpt_tags, np.uint8)
    return tagger.train(windows, tags, 1 + len(PII_KINDS), hidden, steps)


def fit_tagger(
    documents: DataFrame,
    spans: str | None = None,
    sample_rows: int = 4000,
    hidden: int = 8,
    steps: int = 800,
) -> tagger.Weights:
    """Train the tagger on `text`, with labels from `spans`, a column of (kind, start, stop) structs.

    If `spans` is omitted, labels come from the regex patterns, without checksum validation. At most `sample_rows`
    full texts are sampled. Some windows are augmented with synthetic PII and hard negatives in many formats, so even
    an empty or PII-free corpus produces a working tagger.
    """
    require_at_least(1, hidden=hidden, steps=steps)
    key_columns = [name for name in ("doc_id", "text") if name in documents.columns]
    sampled_docs = bounded_sample(documents, sample_rows, key_columns).filter(
        "text != ''"
    )
    sample = sampled_docs.select(
        valid_utf8_text().alias("text"),
        *([F.col(spans).alias("spans")] if spans else []),
    )
    return train_tagger(sample.toArrow().to_pylist(), hidden, steps)


def _merge_pattern_and_tagger_spans(
    text: str, tagged: Iterable[tuple[int, int, int]]
) -> list[tuple[str, int, int, bool]]:
    """Return all pattern spans, plus tagger spans that add coverage and are not just letters inside a word."""
    spans = [(*span, True) for span in find_pattern_spans(text)]
    if tagged:
        unmatched = np.ones(len(text), dtype=bool)
        for _, start, stop, _ in spans:
            unmatched[start:stop] = False
        for tag, start, stop in tagged:
            if (
                unmatched[start:stop].any()
                and not text[max(start - 1, 0) : stop + 1].isalpha()
            ):
                spans.append((PII_KINDS[tag - 1], start, stop, False))
    return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1:]))


def _spans(
    weights: tagger.Weights, texts: list[str | None]
) -> list[list[tuple[str, int, int, bool]]]:
    non_null_texts = [text or "" for text in texts]
    return list(
        map(
            _merge_pattern_and_tagger_spans,
            non_null_texts,
            tagger.tag_spans(weights, non_null_texts),
        )
    )


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, stop, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, stop)
    return "".join([*parts, text[cursor:]])


def find_pii(documents: DataFrame, weights: tagger.Weights) -> DataFrame:
    """Add a `pii` column of type SPANS_TYPE with the PII spans in `text`, ordered by kind and then by start.

    `by_pattern` is true for regex matches and false for tagger predictions. A null or empty text has no spans.
    """

    def kernel(texts: pa.Array) -> list:
        return [_spans(weights, texts.to_pylist())]

    return annotate(documents, valid_utf8_text(), f"pii {SPANS_TYPE}", lambda: kernel)


def mask_pii(documents: DataFrame, weights: tagger.Weights) -> DataFrame:
    """Replace each `find_pii` span in `text` with a placeholder such as `[EMAIL]`, leaving other columns unchanged.

    Overlapping spans are merged into one placeholder with the kind of the first. A null text stays null.
    """

    def kernel(batch: pa.Array) -> list:
        texts = batch.to_pylist()
        texts_with_spans = zip(texts, _spans(weights, texts), strict=True)
        return [
            [
                _mask_spans(text, spans) if spans else None
                for text, spans in texts_with_spans
            ]
        ]

    rows = documents.select(F.struct("*").alias("row"), "text")
    masked = annotate(rows, valid_utf8_text(), "masked string", lambda: kernel)
    return masked.select(
        F.col("row").withField("text", F.coalesce("masked", "row.text")).alias("row")
    ).select("row.*")
