"""Hierarchical language identification: predict the family, then the language within it.

Both levels use linear support vector machines (SVMs) over hashed character n-grams. Families are classified
one-vs-rest. Languages within a family differ in fewer n-grams, so they are classified one-vs-one.
The SVMs only compare the trained languages, so each text also gets a fit score for its predicted language.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import offsets, slice_by_budget
from shelfrank.llm.frames import (
    Kernel,
    annotate,
    bounded_sample,
    code_points,
    valid_utf8_text,
)

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other label is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "austronesian": "id jv ms su tl",
}

_BUCKET_BITS = 16
_MAX_NGRAM_ORDER = 4
_SPACE_CODE_POINT = 32
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Train on snippets of this many characters so that the classifiers also work on short texts.
_SNIPPET_LENGTH = 24
_STEPS = 600
_BATCH = 256
_STEP_SIZE = 0.05
_PENALTY = 1e-4
# Minimum relative frequency for a trigram to count as common in a language, and the trigram order's index.
_FAMILIAR_SHARE, _TRIGRAMS = 2e-5, 2
# Limits the broadcast model to 256 MB.
_MAX_CLASSIFIERS = 1024
_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """The languages in each family, with one-vs-rest SVMs across families and one-vs-one SVMs within them.

    `familiar` maps each language to the per-bucket trigram weights used to compute the fit score.
    """

    members: list[list[str]]
    family_machines: np.ndarray
    pair_machines: list[np.ndarray]
    familiar: dict[str, np.ndarray]


def _build_alphabet_table() -> np.ndarray:
    """Build a lookup table that maps letters to themselves and all other code points to a space."""
    points = np.arange(0x110000, dtype=np.uint32)
    return np.where(
        np.strings.isalpha(points.view("U1")), points, np.uint32(_SPACE_CODE_POINT)
    )


def _encode_letters(
    texts: pa.Array, alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the lowercased texts and each text's padded length.

    Padding prevents n-grams from spanning two texts.
    """
    padded = [
        text + " " * _MAX_NGRAM_ORDER
        for text in pc.utf8_lower(texts).fill_null("").to_pylist()
    ]
    return alphabet[code_points("".join(padded))], np.array(
        [len(text) for text in padded]
    )


def _hash_ngrams(letters: np.ndarray) -> np.ndarray:
    """Return the hash bucket of the n-gram ending at each position, per order. Gaps between words use bucket 0."""
    padded = np.concatenate(
        [np.full(_MAX_NGRAM_ORDER, _SPACE_CODE_POINT, dtype=np.uint32), letters]
    )
    buckets = np.empty((_MAX_NGRAM_ORDER, len(letters)), dtype=np.uint16)
    hashes = np.zeros_like(letters)
    for lag in range(_MAX_NGRAM_ORDER):
        hashes += padded[_MAX_NGRAM_ORDER - lag : len(padded) - lag]
        hashes *= _HASH_MULTIPLIER
        buckets[lag] = hashes >> (32 - _BUCKET_BITS)
    buckets *= (letters != _SPACE_CODE_POINT) | (
        padded[_MAX_NGRAM_ORDER - 1 : -1] != _SPACE_CODE_POINT
    )
    return buckets


def _snippet_features(texts: pa.Array, alphabet: np.ndarray) -> np.ndarray:
    """Return a feature matrix with one row of n-gram buckets per snippet."""
    batches = (
        texts.take(np.arange(*span))
        for span in slice_by_budget(pc.binary_length(texts).to_numpy(), _BATCH_BYTES)
    )
    ngrams = np.concatenate(
        [_hash_ngrams(_encode_letters(batch, alphabet)[0]).T for batch in batches]
    )
    ngrams = ngrams[ngrams.any(axis=1)]
    return np.pad(
        ngrams, ((0, _SNIPPET_LENGTH - len(ngrams) % _SNIPPET_LENGTH), (0, 0))
    ).reshape(-1, _SNIPPET_LENGTH * _MAX_NGRAM_ORDER)


def _fit_svm(positive: np.ndarray, negative: np.ndarray) -> np.ndarray:
    """Fit a linear SVM by minimizing L2-regularized hinge loss with AdaGrad on class-balanced mini-batches."""
    rng = np.random.default_rng(0)
    weights = np.zeros(1 << _BUCKET_BITS)
    squared_grad_sum = np.full(1 << _BUCKET_BITS, 1e-6)
    labels = np.repeat([1.0, -1.0], _BATCH)
    for _ in range(_STEPS):
        batch = np.concatenate(
            [rng.choice(positive, _BATCH), rng.choice(negative, _BATCH)]
        )
        violates_margin = labels * weights[batch].sum(axis=1) < 1
        neg_hinge_grad = np.bincount(
            batch[violates_margin].ravel(),
            np.repeat(labels[violates_margin], batch.shape[1]),
            len(weights),
        )
        gradient = _PENALTY * weights - neg_hinge_grad / len(batch)
        squared_grad_sum += gradient**2
        weights -= _STEP_SIZE * gradient / np.sqrt(squared_grad_sum)
        weights[0] = 0
    return weights


def _fit_svms(
    class_splits: list[tuple[list[str], list[str]]], snippets: dict[str, np.ndarray]
) -> np.ndarray:
    classifiers = [
        _fit_svm(
            *(
                np.concatenate([snippets[language] for language in languages])
                for languages in split
            )
        )
        for split in class_splits
    ]
    return np.array(classifiers, dtype=np.float32).reshape(
        len(class_splits), 1 << _BUCKET_BITS
    )


def _fit_trigram_weights(snippets: np.ndarray) -> np.ndarray:
    """Return trigram weights: 0 for rare buckets, otherwise scaled so that unseen texts in the language average 1.

    Coverage of unseen text is estimated from leave-one-out counts, so small samples give more lenient scores.
    """
    counts = np.bincount(
        snippets[:, _TRIGRAMS::_MAX_NGRAM_ORDER].ravel(), minlength=1 << _BUCKET_BITS
    )
    counts[0] = 0
    min_count = max(1, _FAMILIAR_SHARE * counts.sum())
    coverage = counts[counts - 1 >= min_count].sum() / max(1, counts.sum())
    return (
        (counts >= min_count) / coverage if coverage else np.arange(len(counts)) > 0
    ).astype(np.float32)


def fit_language_model(
    labelled: DataFrame,
    sample_rows: int = 500,
    families: Mapping[str, str] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train a language identifier on (text, lang) rows, ignoring rows with a null label or no letters.

    Samples about `sample_rows` full texts per language. `families` maps each family to its space-separated
    language labels.
    """
    key_cols = [name for name in ("doc_id", "text") if name in labelled.columns]
    sample_df = bounded_sample(
        labelled.select(*key_cols, "lang"), sample_rows, key_cols, strata="lang"
    )
    sample = sample_df.select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    ).toArrow()
    sample = sample.filter(pc.match_substring_regex(sample["text"], r"\pL")).sort_by(
        "text"
    )

    family_by_language = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    alphabet = _build_alphabet_table()
    snippets = {}
    languages_by_family = {}
    for language in sorted(set(sample["lang"].to_pylist())):
        snippets[language] = _snippet_features(
            sample.filter(pc.field("lang") == language)["text"].unique(), alphabet
        )
        languages_by_family.setdefault(
            family_by_language.get(language, (language,)), []
        ).append(language)
    members = list(languages_by_family.values())
    one_vs_rest = [
        (group, [other for other in snippets if other not in group])
        for group in members
        if len(members) > 1
    ]
    one_vs_one = [[([a], [b]) for a, b in combinations(group, 2)] for group in members]
    if len(one_vs_rest) + sum(map(len, one_vs_one)) > _MAX_CLASSIFIERS:
        raise ValueError(
            f"these languages need over {_MAX_CLASSIFIERS} machines; divide the largest families"
        )
    return LanguageModel(
        members,
        _fit_svms(one_vs_rest, snippets),
        [_fit_svms(pairs, snippets) for pairs in one_vs_one],
        {
            language: _fit_trigram_weights(features)
            for language, features in snippets.items()
        },
    )


def _compute_margins(
    ngrams: np.ndarray, lengths: np.ndarray, classifiers: np.ndarray
) -> np.ndarray:
    """Return margins of shape (texts, classifiers), scaled like z-scores so that confidence grows with text length."""
    starts = offsets(lengths)[:-1]
    sums = np.zeros((len(lengths), len(classifiers)))
    for order_buckets in ngrams:
        buckets = order_buckets.astype(np.intp)
        for column, weights in enumerate(classifiers):
            sums[:, column] += np.add.reduceat(
                weights[buckets], starts, dtype=np.float64
            )
    return sums / np.sqrt(lengths / _SNIPPET_LENGTH)[:, None]


def _confidence(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins)


def _predict_family(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not margins.shape[1]:
        return np.zeros(len(margins), dtype=int), np.ones(len(margins))
    sorted_margins = np.sort(margins, axis=1)
    return margins.argmax(axis=1), _confidence(
        (sorted_margins[:, -1] - sorted_margins[:, -2]) / 2
    )


def _predict_family_member(
    margins: np.ndarray, num_members: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the language with the most one-vs-one votes and its minimum pairwise confidence.

    Ties are broken by the highest minimum confidence.
    """
    pairwise_scores = np.ones((len(margins), num_members, num_members))
    first, second = np.triu_indices(num_members, 1)
    pairwise_scores[:, first, second], pairwise_scores[:, second, first] = _confidence(
        margins
    ), _confidence(-margins)
    min_scores = pairwise_scores.min(axis=2)
    predictions = (2 * (pairwise_scores > 0.5).sum(axis=2) + min_scores).argmax(axis=1)
    return predictions, min_scores[np.arange(len(predictions)), predictions]


def _trigram_fit_score(trigrams: np.ndarray, familiar: np.ndarray | None) -> float:
    return (
        0.0
        if familiar is None
        else min(
            1.0, float(familiar[trigrams].sum()) / max(1, np.count_nonzero(trigrams))
        )
    )


def _predict(
    texts: pa.Array, model: LanguageModel, alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list]:
    languages = np.full(len(texts), UNDETERMINED, dtype=object)
    scores = np.zeros(len(texts))
    letters, lengths = _encode_letters(texts, alphabet)
    has_letter = np.logical_or.reduceat(
        letters != _SPACE_CODE_POINT, offsets(lengths)[:-1]
    )
    ngrams = _hash_ngrams(letters)
    families, family_scores = _predict_family(
        _compute_margins(ngrams, lengths, model.family_machines)
    )
    for family, (members, classifiers) in enumerate(
        zip(model.members, model.pair_machines, strict=True)
    ):
        if (in_family := has_letter & (families == family)).any():
            margins = _compute_margins(
                ngrams.compress(np.repeat(in_family, lengths), axis=1),
                lengths[in_family],
                classifiers,
            )
            predictions, member_scores = _predict_family_member(margins, len(members))
            languages[in_family] = np.array(members, dtype=object)[predictions]
            scores[in_family] = family_scores[in_family] * member_scores
    trigrams = np.split(ngrams[_TRIGRAMS], offsets(lengths)[1:-1])
    return (
        languages,
        scores,
        list(map(_trigram_fit_score, trigrams, map(model.familiar.get, languages))),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `fit` columns, computed from the full `text` only.

    `score` and `fit` range from 0 to 1. `score` is the confidence relative to the other trained languages. `fit` is
    the fraction of the text's trigrams that are common in the predicted language, normalized by the fraction
    expected for that language; it is low for unknown languages. Null texts and texts with no letters get "und" and
    0 for both, as do all texts if the model has no languages. Exact ties go to the label that sorts first.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def create_kernel() -> Kernel:
        local_model = LanguageModel(**broadcast_model.value)
        alphabet = _build_alphabet_table()
        return lambda texts: _predict(texts, local_model, alphabet)

    return annotate(
        documents,
        valid_utf8_text(),
        "lang_pred string, score double, fit double",
        create_kernel,
        _BATCH_BYTES,
    )


def filter_by_language_confidence(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_fit: float = 0.55,
) -> DataFrame:
    """Keep documents whose language is identified with at least `min_score` and `min_fit`, leaving rows unchanged.

    A model with no languages cannot make predictions, so in that case only texts with no letters are dropped.
    """
    if not model.members:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        documents.select(F.struct("*").alias("row"), "text"), model
    )
    is_confident = (F.col("score") >= min_score) & (F.col("fit") >= min_fit)
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & is_confident
    ).select("row.*")
