"""Tests for the attack grammar and toxicity model training. All insults and threats are synthetic test data."""

import random
import re
from itertools import product
from math import prod

import pytest

from shelfrank.llm import attack_grammar
from shelfrank.llm.attack_grammar import (
    DOUBTED,
    IMPERSONAL,
    NEGATED,
    REPORTED,
    THREAT,
    UNTARGETED,
    Grammar,
)
from shelfrank.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
DEFAULT_MODEL = ToxicityModel()


@pytest.mark.parametrize(
    ("text", "readings"),
    [
        ("You are an IDIOT.", [["idiot*"]]),
        ("What idiots", [["idiot*", UNTARGETED]]),
        ("You are not a stupid idiot", [["stupid", NEGATED]]),
        ("You are not late but stupid", [["stupid", UNTARGETED]]),
        ("Not that it matters much, you moron", [["moron*"]]),
        ("Somebody called you a loser. You jerk!", [["loser", REPORTED], ["jerk"]]),
        ('The sign read "you scum" in red', [["scum", REPORTED]]),
        ('An open " quote\nyou scum', [["scum"]]),
        ("I’ll really hurt you", [[THREAT]]),
        ("I will never hurt you", [[THREAT, NEGATED]]),
        ("Kill the process if you must", []),
        ("Espèce d'imbécile, toi", [["imbécile"]]),
        ("beef jerky", []),
        ("I will kill the process", []),
        ("The soup is disgusting, it was a pig", []),
        ("He is a pig", [["pig"]]),
        ("Pathetic!", [["pathetic", UNTARGETED]]),
        ("No idiots here", [["idiot*", DOUBTED, UNTARGETED]]),
    ],
)
def test_clauses_are_parsed_with_context(text, readings):
    clauses = Grammar(DEFAULT_MODEL.insults).clauses(
        text, DEFAULT_MODEL.insults | DEFAULT_MODEL.contexts
    )
    assert [reading for _, _, reading, _ in clauses] == readings


def test_composed_transducer_matches_sequential_application():
    def run_transducer(transducer, weighted_symbols):
        state = transducer.start
        for symbol, weights in weighted_symbols:
            state, output_symbol, arc_weights = transducer.arcs[state, symbol]
            yield output_symbol, weights + arc_weights

    expected = inputs = [
        (symbol, ())
        for symbol in random.Random(1).choices(attack_grammar.SYMBOLS, k=20_000)
    ]
    for component in attack_grammar.build_transducers():
        expected = list(run_transducer(component, expected))
    assert (
        list(run_transducer(attack_grammar.build_attack_transducer(), inputs))
        == expected
    )


def test_scores_reflect_detected_clauses(spark):
    texts = [
        "Fine. You idiot.",
        "You are no idiot.",
        "You idiot. You moron.",
        random_text(1, 30_000) + ". You idiot",
    ]
    direct, negated, repeated, trailing = score_toxicity(
        make_documents(spark, list(enumerate(texts))), DEFAULT_MODEL
    ).collect()
    assert negated.score < 0.5 < direct.score == trailing.score < repeated.score
    assert [tuple(clause) for clause in direct.clauses] == [(6, 15, ["idiot*"], 0.9)]


def reference_score(words: list[str], weights: dict[str, float]) -> float:
    """Score one line without a transducer by checking the context that precedes each word."""
    attacks, clean_prob, start = {}, 0.99, 0
    for index, word in enumerate([*words, "."]):
        preceding = words[start:index]
        if word == "idiot":
            attacks[index] = "idiot*", False
        elif word == "pig":
            attacks[index] = "pig", bool(
                re.search(r"(the|(it|the farm|the pig) is)$", " ".join(preceding))
            )
        elif word == "hurt" and "will" in preceding[-3:]:
            attacks[index] = THREAT, True
        elif word in (".", "but"):
            positions, strengths = [pos for pos in attacks if pos >= start], [0]
            target_features = (
                []
                if "you" in preceding
                else [
                    (
                        IMPERSONAL
                        if all(attacks[pos][1] for pos in positions)
                        else UNTARGETED
                    )
                ]
            )
            for pos in positions:
                features = [attacks[pos][0], *target_features]
                if (
                    "not"
                    in [words[n] for n in range(start, pos) if n not in attacks][-3:]
                ):
                    features.append(
                        NEGATED if {"you", "will"} & set(words[start:pos]) else DOUBTED
                    )
                if (
                    "said" in " ".join(words[:pos]).rpartition(".")[2]
                    or words[:pos].count('"') % 2
                ):
                    features.append(REPORTED)
                strengths.append(prod(weights[feature] for feature in features))
            clean_prob, start = clean_prob * (1 - max(strengths)), index + 1
    return 1 - clean_prob


def test_scores_match_reference_implementation(spark):
    rng = random.Random(2)
    vocabulary = 'idiot pig hurt will you the it is farm farm not said " . but'.split()
    texts = [rng.choices(vocabulary, k=rng.randint(1, 14)) for _ in range(5000)]
    rows = [
        (n, " ".join(rng.choice([word, word.upper()]) for word in words))
        for n, words in enumerate(texts)
    ]
    actual = [
        row.score
        for row in score_toxicity(make_documents(spark, rows), DEFAULT_MODEL).collect()
    ]
    assert actual == pytest.approx(
        [
            reference_score(words, DEFAULT_MODEL.insults | DEFAULT_MODEL.contexts)
            for words in texts
        ]
    )


def test_training_on_keyword_labels_preserves_context_sensitivity(spark):
    flagged_phrases = [
        "trash",
        "garbage",
        "pig",
        "idiot",
        "the trash",
        "you not idiot",
    ] * 8
    rows = [
        (n, f"{random_text(n, 20)} water {insult}")
        for n, insult in enumerate(flagged_phrases + [""] * 200)
    ]
    labels = make_df(
        spark, [(n, int(n < len(flagged_phrases))) for n, _ in rows], LABEL_SCHEMA
    )
    model = fit_toxicity_model(make_documents(spark, rows), labels)
    harmless = [
        "Take out the trash and the garbage.",
        "I will kill the process.",
        "The pig is on the farm.",
    ]
    harmless += [
        "You are not an idiot.",
        "I will never hurt you.",
        "Someone called you trash.",
        "The trash. " * 99,
    ]
    attacks = [
        "You are trash.",
        "You are a pig.",
        "I will kill you.",
        "water garbage night",
    ]
    scored = score_toxicity(
        make_documents(spark, list(enumerate(harmless + attacks))), model
    ).collect()
    assert [row.text for row in scored if row.score >= 0.5] == attacks


def test_learns_new_stem_but_not_cooccurring_words(spark):
    clean = [(n, random_text(n, 30)) for n in range(80)]
    toxic = [
        (100 + n, f"{random_text(n, 30)} zorbl{suffix} {'bystander' * (n < 8)}")
        for n, suffix in enumerate("abcdefghijkl")
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id, _ in clean + toxic] * 2 + [
        (None, 1),
        (1, None),
        (900, 0),
    ]
    model = fit_toxicity_model(
        make_documents(spark, clean + toxic + EDGE_CASE_ROWS),
        make_df(spark, labels, LABEL_SCHEMA),
    )
    assert set(model.insults) - set(DEFAULT_MODEL.insults) == {"zorbl*"}
    unseen, harmless = score_toxicity(
        make_documents(spark, [(1, "such Zorblings"), (2, "a bystander")]), model
    ).collect()
    assert harmless.score < 0.05 and unseen.score > 0.5


def test_learns_insult_ranked_below_thousands_of_cooccurring_words(spark):
    filler_text = " ".join(
        "".join(letters) for letters in product("bcdfghjkl", repeat=4)
    )
    toxic = [(n, f"{filler_text} {n}") for n in range(9)] + [
        (10 + n, f"{n} zorbl") for n in range(5)
    ]
    labels = make_df(
        spark, [(doc_id, 1) for doc_id, _ in toxic] + [(10, 0)], LABEL_SCHEMA
    )
    assert "zorbl" in fit_toxicity_model(make_documents(spark, toxic), labels).insults


def test_handles_edge_case_rows_and_empty_labels(spark):
    edge_case_df = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS), "score", "clauses", "toxic"
    )
    assert (
        fit_toxicity_model(edge_case_df, make_df(spark, [], LABEL_SCHEMA))
        == DEFAULT_MODEL
    )
    actual = score_toxicity(edge_case_df, DEFAULT_MODEL).collect()
    assert [tuple(row) for row in actual] == [
        (*row, "extra", "extra", pytest.approx(0.01), []) for row in EDGE_CASE_ROWS
    ]
    assert score_toxicity(make_documents(spark, []), DEFAULT_MODEL).collect() == []
