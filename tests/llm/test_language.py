"""Tests for language identification on synthetic text."""

import math
from dataclasses import replace
from itertools import combinations, product

import pytest

from shelfrank.llm.frames import bounded_sample
from shelfrank.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_confidence,
)
from tests.helpers import make_df, get_physical_plan, collect_sorted
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text(n, 60, lang), lang) for lang in COMMON_WORDS for n in range(15)
    ]
    return fit_language_model(
        make_df(
            spark,
            [*rows, (None, "en"), ("123", "xx"), ("unlabelled", None)],
            LABELLED_SCHEMA,
        )
    )


def test_trains_one_classifier_per_language_pair_in_each_family(model):
    assert model.members == [["de", "en", "nl"], ["es", "fr"]]
    assert len(model.family_machines) == 2 and [
        len(classifiers) for classifiers in model.pair_machines
    ] == [3, 1]


def test_identifies_short_unseen_texts_without_shuffle(spark, model):
    rows = [
        (random_text(f"new{n}", 5, lang).upper(), lang)
        for lang in COMMON_WORDS
        for n in range(30)
    ]
    predictions_df = identify_languages(make_df(spark, rows, LABELLED_SCHEMA), model)
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1
        for row in predictions_df.collect()
    )
    assert "Exchange" not in get_physical_plan(predictions_df)


def reference_prediction(text: str, model) -> tuple[str, float]:
    """Return (language, score), hashing each n-gram and evaluating each classifier without vectorization."""
    padded = "    " + "".join(c if c.isalpha() else " " for c in text.lower()) + "    "
    buckets = []
    for end in range(4, len(padded)):
        ngram_hash = 0
        for offset in range(4 if padded[end - 1 : end + 1].strip() else 0):
            ngram_hash = (ngram_hash + ord(padded[end - offset])) * 0x9E3779B1 % 2**32
            buckets.append(ngram_hash >> 16)

    def compute_margin(classifier) -> float:
        return sum(float(classifier[bucket]) for bucket in buckets) / math.sqrt(
            (len(padded) - 4) / 24
        )

    def to_probability(margin: float) -> float:
        return 0.5 + 0.5 * math.tanh(margin)

    germanic, romance = map(compute_margin, model.family_machines)
    languages = model.members[romance > germanic]
    classifiers = model.pair_machines[romance > germanic]
    pair_probs = {lang: [] for lang in languages}
    for (first, second), classifier in zip(
        combinations(languages, 2), classifiers, strict=True
    ):
        pair_probs[first].append(to_probability(compute_margin(classifier)))
        pair_probs[second].append(to_probability(-compute_margin(classifier)))
    predicted = max(
        languages,
        key=lambda lang: (
            sum(prob > 0.5 for prob in pair_probs[lang]),
            min(pair_probs[lang]),
        ),
    )
    return predicted, to_probability(abs(germanic - romance) / 2) * min(
        pair_probs[predicted]
    )


def test_mixed_language_predictions_match_reference(spark, model):
    cases = product(COMMON_WORDS, COMMON_WORDS, (1, 2))
    texts = [
        f"{random_text(n, 1, first)}, 7 {random_text(n, n, second).upper()}"
        for first, second, n in cases
    ]
    for row in identify_languages(
        make_documents(spark, list(enumerate(texts))), model
    ).collect():
        language, score = reference_prediction(row.text, model)
        assert (row.lang_pred, row.score) == (language, pytest.approx(score))


def test_breaks_ties_alphabetically(spark, model):
    zero_weights = [0 * classifiers for classifiers in model.pair_machines]
    tied_model = replace(
        model, family_machines=0 * model.family_machines, pair_machines=zero_weights
    )
    assert identify_languages(
        make_documents(spark, [(1, "maison")]), tied_model
    ).first()[2:4] == ("de", 0.25)


def test_prediction_uses_full_text(spark, model):
    mostly_french = random_text(1, 2000, "en") + " " + random_text(1, 20_000, "fr")
    assert (
        identify_languages(make_documents(spark, [(1, mostly_french)]), model)
        .first()
        .lang_pred
        == "fr"
    )


def test_filters_out_unknown_languages_and_gibberish(spark, model):
    unknown = [
        "Wczoraj wieczorem poszliśmy do kina, a potem długo rozmawialiśmy o filmie.",
        "Eilen illalla menimme elokuviin ja sen jälkeen keskustelimme pitkään.",
        "Вчера вечером мы пошли в кино, а потом долго говорили о фильме.",
        "asdkjh qweoiu zxcmnb lkjasd poiqwe",
    ]
    known = [random_text("kept", 8, lang) for lang in COMMON_WORDS]
    filtered_df = filter_by_language_confidence(
        make_documents(spark, list(enumerate(unknown + known))), model
    )
    assert [text for _, text in collect_sorted(filtered_df)] == known


def test_handles_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, (907, "12 34 !?")]
    actual = identify_languages(
        with_conflicting_columns(make_documents(spark, rows), "SCORE", "lang_pred"),
        model,
    ).collect()
    assert [tuple(row[:3]) for row in actual] == [(*row, "extra") for row in rows]
    for row in actual:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in COMMON_WORDS and row.score > 0)
            if has_letter
            else row[3:] == ("und", 0, 0)
        )


def test_handles_single_language_and_empty_models(spark):
    docs_df = make_documents(spark, [(1, "word"), (2, "42")])
    single_lang_model, empty_model = (
        fit_language_model(make_df(spark, rows, LABELLED_SCHEMA))
        for rows in ([("a", "zz")], [])
    )
    assert collect_sorted(identify_languages(docs_df, single_lang_model)) == [
        (1, "word", "zz", 1, 1),
        (2, "42", "und", 0, 0),
    ]
    assert collect_sorted(identify_languages(docs_df, empty_model)) == [
        (1, "word", "und", 0, 0),
        (2, "42", "und", 0, 0),
    ]
    assert collect_sorted(filter_by_language_confidence(docs_df, empty_model)) == [
        (1, "word")
    ]
    assert (
        identify_languages(make_documents(spark, []), single_lang_model).collect() == []
    )


def test_sample_is_bounded_stratified_and_deterministic(spark):
    df = spark.range(30_000).selectExpr(
        "id", "CASE WHEN id < 10 THEN 'rare' WHEN id > 99 THEN 'hot' END AS lang"
    )
    sample = collect_sorted(bounded_sample(df, 100, ["id"], strata="lang"))
    assert sample[:10] == [(n, "rare") for n in range(10)] and 70 < len(sample) <= 200
    assert sample == collect_sorted(
        bounded_sample(df.repartition(7), 100, ["id"], strata="lang")
    )
