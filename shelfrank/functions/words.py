"""Tokenization of titles that mix unsegmented Han text with Latin brand names, sizes and model codes."""

import math
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase

# The CJK Unified Ideographs block.
FIRST_HAN, LAST_HAN = "一", "鿿"

_HAN_RANGE = f"{FIRST_HAN}-{LAST_HAN}"
_RUN_PATTERN = rf"[{_HAN_RANGE}]+|[\p{{L}}\p{{Nd}}&&[^{_HAN_RANGE}]]+"

# Interpolation weight of the bigram probability. The remainder goes to the unigram probability.
CONTEXT_WEIGHT = 0.3
# Probability assigned to an out-of-vocabulary character.
_UNSEEN_PROBABILITY = 1e-12


def ascii_lower(text: str) -> str:
    """Build SQL that lowercases A to Z and leaves all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def runs(title: str) -> str:
    """Build SQL that extracts the title's runs of Han characters and runs of other letters and digits, in order."""
    return f"regexp_extract_all({ascii_lower(title)}, r'{_RUN_PATTERN}', 0)"


def bigrams(title: str) -> str:
    """Build SQL like `runs`, but replace each Han run of two or more characters with its character bigrams."""
    han_bigram = f"[{_HAN_RANGE}]{{2}}"
    single_han = f"(?<![{_HAN_RANGE}])[{_HAN_RANGE}]"
    non_han_run = rf"[\p{{L}}\p{{Nd}}&&[^{_HAN_RANGE}]]+"
    # Capture the token in a lookahead so that a bigram consumes only its first character.
    pattern = (
        f"(?=({han_bigram}|{single_han}|{non_han_run}))(?:[{_HAN_RANGE}]|{non_han_run})"
    )
    return f"regexp_extract_all({ascii_lower(title)}, r'{pattern}', 1)"


def candidate_words(title: str, max_length: int) -> str:
    """Build SQL for the title's distinct candidate words: its runs and its Han n-grams up to `max_length`."""
    ngrams = (
        f"regexp_extract_all({title}, r'(?=([{_HAN_RANGE}]{{{size}}}))', 1)"
        for size in range(1, max_length + 1)
    )
    return f"array_distinct(concat({runs(title)}, {', '.join(ngrams)}))"


def is_han(text: str) -> str:
    """Build SQL that tests whether `text` contains only Han characters."""
    return rf"{text} RLIKE r'\A[{_HAN_RANGE}]+\z'"


def word_lengths_by_first_char(words) -> dict[str, list[int]]:
    """Map each first character to the distinct lengths of its multi-character words, longest first."""
    lengths: dict[str, set[int]] = {}
    for word in words:
        if len(word) > 1:
            lengths.setdefault(word[0], set()).add(len(word))
    return {
        first_char: sorted(sizes, reverse=True) for first_char, sizes in lengths.items()
    }


def cut_longest(run: str, entries, lengths: dict[str, list[int]]) -> list[str]:
    """Segment a Han run by forward maximum matching against `entries`, falling back to single characters."""
    words, start = [], 0
    while start < len(run):
        word = run[start]
        for size in lengths.get(word, ()):
            if run[start : start + size] in entries:
                word = run[start : start + size]
                break
        words.append(word)
        start += len(word)
    return words


def loose_stretches(
    run: str, entries, lengths: dict[str, list[int]], stop_words
) -> list[str]:
    """Return the out-of-vocabulary spans of a Han run, split at dictionary entries and stop words.

    Each span includes one character of context on each side, or a space at the run boundary.
    """
    spans, start, padded = [], 0, f" {run} "
    for is_oov, words in groupby(
        cut_longest(run, entries, lengths),
        lambda w: w not in entries and w not in stop_words,
    ):
        stop = start + sum(map(len, words))
        if is_oov:
            spans.append(padded[start : stop + 2])
        start = stop
    return spans


def cut_likeliest(
    run: str, shares: dict, followers: dict, lengths: dict[str, list[int]]
) -> list[str]:
    """Segment a Han run into its most probable word sequence under a bigram model (Viterbi).

    `shares` holds unigram probabilities, and `followers` holds bigram probabilities keyed by (previous word, word).
    """
    # paths[end][word] is the (log probability, previous word) of the best segmentation ending with `word` at `end`.
    paths: list[dict] = [{"": (0.0, "")}] + [{} for _ in run]
    for start, first_char in enumerate(run):
        candidates = (run[start : start + size] for size in lengths.get(first_char, ()))
        for word in [*(word for word in candidates if word in shares), first_char]:
            unigram_term = (1 - CONTEXT_WEIGHT) * shares.get(word, _UNSEEN_PROBABILITY)
            paths[start + len(word)][word] = max(
                (
                    log_prob
                    + math.log(
                        unigram_term
                        + CONTEXT_WEIGHT * followers.get((prev_word, word), 0.0)
                    ),
                    prev_word,
                )
                for prev_word, (log_prob, _) in paths[start].items()
            )
    words, end = [], len(run)
    word = max(paths[end], key=paths[end].get)
    while end:
        words.append(word)
        word, end = paths[end][word][1], end - len(word)
    return words[::-1]
