"""Score toxicity as the probability that at least one clause of a text is a real attack.

The grammar assigns each matched clause a weight, and the weights are combined with noisy-OR. Labels are used to
learn new insults (words or stems in any language) and to fit the weights. The negated and impersonal weights stay
fixed, because training data without such clauses would reduce the grammar to keyword matching.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import flatten_values, list_lengths, parent_row_indices
from shelfrank.llm.attack_grammar import (
    AMBIGUOUS_INSULTS,
    DOUBTED,
    IMPERSONAL,
    NEGATED,
    REPORTED,
    THREAT,
    UNTARGETED,
    Grammar,
)
from shelfrank.llm.frames import Kernel, annotate, bounded_sample, valid_utf8_text
from shelfrank.operators.joins import join_dimension
from shelfrank.operators.staging import stage
from shelfrank.session import compute_chunk_count

CLAUSES_TYPE = (
    "array<struct<start: int, stop: int, reading: array<string>, weight: double>>"
)

# Prior weights for the grammar's contexts and for common insults in its four languages.
CONTEXT_WEIGHTS = {
    THREAT: 0.9,
    UNTARGETED: 0.5,
    DOUBTED: 0.1,
    REPORTED: 0.25,
    NEGATED: 0.1,
    IMPERSONAL: 0.0,
}
_FIXED_CONTEXTS = (NEGATED, IMPERSONAL)
_UNAMBIGUOUS_INSULTS = "idiot* moron* imbecil* stupid loser scum jerk bastard dummkopf trottel imbécile crétin estúpido"
COMMON_INSULTS = dict.fromkeys(_UNAMBIGUOUS_INSULTS.split(), 0.9) | dict.fromkeys(
    AMBIGUOUS_INSULTS, 0.7
)

_STEM_LENGTHS = range(3, 9)
# Term frequency saturation: one occurrence in a text is evidence 1, and repeats approach this limit.
_SATURATION = 4
# Minimum evidence to select an insult, in units of toxic texts that contain it once and have no other attack.
_MIN_EVIDENCE = 4.5
_PRIOR_STRENGTH = 0.1
_FIT_STEPS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """Insult and context weights in [0, 1], and the base score for a text with no attack."""

    insults: Mapping[str, float] = field(default_factory=COMMON_INSULTS.copy)
    contexts: Mapping[str, float] = field(default_factory=CONTEXT_WEIGHTS.copy)
    base_score: float = 0.01


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` in [0, 1] for `text`, and the `clauses` (CLAUSES_TYPE) that contribute to it.

    A clause's `reading` lists its insult or threat and any mitigating contexts. Ties between attacks go to the name
    that sorts last. Texts with no attack, including null and empty ones, get no clauses and the model's base score.
    """
    grammar = Grammar(model.insults)
    weights = {**model.insults, **model.contexts}

    def create_kernel() -> Kernel:
        def kernel(texts: pa.Array) -> list:
            # The grammar emits an attack only on a trigger word, so texts without one can be skipped.
            has_trigger = pc.match_substring_regex(
                texts, grammar.trigger, ignore_case=True
            )
            candidates = pc.if_else(has_trigger, texts, None).to_pylist()
            matches = [
                list(grammar.clauses(text, weights)) if text else []
                for text in candidates
            ]
            return [
                [
                    1
                    - (1 - model.base_score)
                    * prod(1 - clause[-1] for clause in clauses)
                    for clauses in matches
                ],
                matches,
            ]

        return kernel

    return annotate(
        documents,
        valid_utf8_text(),
        f"score double, clauses {CLAUSES_TYPE}",
        create_kernel,
    )


def _candidate_terms(sample: DataFrame, clean_cost: float) -> pa.Table:
    """Return (term, against, rows, uses) for each word and stem in `sample` that meets the evidence threshold."""
    words = sample.selectExpr(
        "row",
        "toxic",
        r"explode(regexp_extract_all(lower(text), r'\p{L}+', 0)) AS word",
    )
    stems = (
        f"IF(length(word) >= {length}, left(word, {length}) || '*', NULL)"
        for length in _STEM_LENGTHS
    )
    word_counts = words.repartition("row").groupBy("row", "toxic", "word").count()
    terms = word_counts.selectExpr(
        "*", f"explode(array(word, {', '.join(stems)})) AS term"
    ).filter("term IS NOT NULL")
    evidence_expr = (
        f"{_SATURATION} * sum(count) / (sum(count) + {_SATURATION - 1}) AS uses"
    )
    term_frequencies = terms.groupBy("row", "toxic", "term").agg(F.expr(evidence_expr))
    term_stats = term_frequencies.groupBy("term").agg(
        F.expr("sum(IF(toxic, uses, 0)) AS support"),
        (F.expr("sum(IF(toxic, 0, uses))") * clean_cost).alias("against"),
        F.expr("array_sort(collect_list(IF(toxic, struct(row, uses), NULL))) AS texts"),
    )
    candidates = term_stats.filter(F.col("support") - F.col("against") >= _MIN_EVIDENCE)
    # Break ties by preferring whole words, then longer stems.
    sort_keys = [
        "round(against - support, 6)",
        "endswith(term, '*')",
        "-length(term)",
        "term",
    ]
    ranked = stage(candidates).frame.orderBy(*map(F.expr, sort_keys))
    return ranked.selectExpr(
        "term", "against", "texts.row AS rows", "texts.uses"
    ).toArrow()


def _greedy_set_cover(candidates: pa.Table) -> list[str]:
    """Greedily select terms by their evidence in the toxic texts that no selected term covers yet.

    This skips words that merely co-occur with insults, for example in many duplicates of one toxic text.
    """
    _, text_idx = np.unique(flatten_values(candidates["rows"]), return_inverse=True)
    term_idx = parent_row_indices(list_lengths(candidates["rows"]))
    frequencies = flatten_values(candidates["uses"])
    uncovered, selected = np.ones(len(text_idx)), []
    penalties = candidates["against"].to_numpy().copy()
    while len(candidates):
        evidence = (
            np.bincount(term_idx, frequencies * uncovered[text_idx], len(penalties))
            - penalties
        ).round(6)
        if evidence[best := evidence.argmax()] < _MIN_EVIDENCE:
            break
        selected.append(candidates["term"][best].as_py())
        uncovered[text_idx[term_idx == best]] = 0
    return selected


def _count_readings(sample: DataFrame, model: ToxicityModel) -> pa.Table:
    """Return (toxic, readings, times, count): text counts grouped by label, distinct readings and their frequencies.

    The grammar has few distinct readings, so rows stay small regardless of text length.
    """
    clauses = score_toxicity(sample, model).selectExpr(
        "row", "toxic", "explode_outer(clauses.reading) AS reading"
    )
    reading_counts = F.expr(
        "array_sort(collect_list(IF(reading IS NULL, NULL, struct(reading, count)))) AS own"
    )
    per_text = (
        clauses.groupBy("row", "toxic", "reading")
        .count()
        .groupBy("row", "toxic")
        .agg(reading_counts)
    )
    grouped = per_text.groupBy(
        "toxic",
        F.col("own.reading").alias("readings"),
        F.col("own.count").alias("times"),
    )
    return grouped.count().toArrow()


def _fit_weights(sample: DataFrame, initial: ToxicityModel) -> ToxicityModel:
    """Fit weights by maximizing the label likelihood, regularized by a weak prior centered on the `initial` model."""
    counts = _count_readings(sample, initial)
    priors = {**initial.insults, **initial.contexts, "": initial.base_score}
    readings = pc.list_flatten(counts["readings"])
    weight_idx = pc.index_in(pc.list_flatten(readings), pa.array(priors)).to_numpy()
    clause_idx = parent_row_indices(list_lengths(readings))
    text_idx = parent_row_indices(list_lengths(counts["readings"]))
    is_toxic = counts["toxic"].to_numpy()
    text_counts = counts["count"].to_numpy()
    frequencies = flatten_values(counts["times"])
    is_trainable = ~np.isin(list(priors), _FIXED_CONTEXTS)

    prior_logits = np.array(
        [
            np.log(weight / (1 - weight))
            for weight in np.clip(list(priors.values()), 1e-4, 1 - 1e-4)
        ]
    )
    logits = prior_logits.copy()
    mean_sq_grad = np.full(len(prior_logits), 1e-8)
    for step in range(_FIT_STEPS):
        weights = 1 / (1 + np.exp(-logits))
        clause_probs = np.exp(
            np.bincount(clause_idx, np.log(weights[weight_idx]), len(text_idx))
        )
        clean_probs = (1 - weights[-1]) * np.exp(
            np.bincount(text_idx, frequencies * np.log1p(-clause_probs), len(is_toxic))
        )
        text_grad = text_counts * np.where(
            is_toxic, clean_probs / (1 - clean_probs), -1
        )
        clause_grad = (
            text_grad[text_idx] * frequencies * clause_probs / (1 - clause_probs)
        )
        gradient = np.bincount(
            weight_idx, clause_grad[clause_idx], len(prior_logits)
        ) * (1 - weights)
        gradient[-1] = text_grad.sum() * weights[-1]
        gradient -= _PRIOR_STRENGTH * (logits - prior_logits)
        mean_sq_grad += 0.1 * (gradient**2 - mean_sq_grad)
        logits += (
            is_trainable
            * 0.1
            * (1 - step / _FIT_STEPS)
            * gradient
            / np.sqrt(mean_sq_grad + 1e-12)
        )
    fitted = dict(
        zip(priors, (1 / (1 + np.exp(-logits))).round(3).tolist(), strict=True)
    )
    return ToxicityModel(
        {t: fitted[t] for t in initial.insults},
        {c: fitted[c] for c in initial.contexts},
        fitted[""],
    )


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 3000
) -> ToxicityModel:
    """Fit a model on `documents` (doc_id, text) and `labels` (doc_id, toxic), where toxic is 0 or 1.

    Training samples up to about `sample_rows` labels per class. Null ids and labels are ignored. Rows are
    deduplicated by id, keeping one text and marking it toxic if any of its labels is. With no labels, the built-in
    lexicon and weights are returned.
    """
    deduped_labels = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(boolean(toxic)) AS toxic"))
    )
    label_sample = stage(
        bounded_sample(deduped_labels, sample_rows, ["doc_id"], strata="toxic"),
        toxic="count_if(toxic)",
    )
    labelled = join_dimension(
        documents.select("doc_id", "text"), label_sample, "doc_id"
    )
    texts = labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    deduped_texts = texts.select(
        F.xxhash64("text", "toxic").alias("row"), "text", "toxic"
    ).distinct()
    sample = stage(
        deduped_texts.repartition(
            compute_chunk_count(documents.sparkSession, label_sample.rows, 1000)
        )
    ).frame
    num_toxic = label_sample.measures["toxic"]
    learned_terms = _greedy_set_cover(
        _candidate_terms(
            sample,
            clean_cost=max(1.0, 3 * num_toxic / max(label_sample.rows - num_toxic, 1)),
        )
    )
    return _fit_weights(
        sample, ToxicityModel(COMMON_INSULTS | dict.fromkeys(learned_terms, 0.9))
    )
