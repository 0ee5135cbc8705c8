"""Quality rules kept as a ledger, in built-in functions only.

Texts are read once. The ledger holds their measurements and one bit per failed rule. What to keep is a
separate, versioned policy over those bits, so policies can be changed, compared and ablated on a stored
ledger without touching a text again.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.frames import columns_except, with_struct_fields

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRule:
    """A rule's place in the ledger, which it keeps for good, and the SQL over measurements by which a text fails."""

    bit: int
    name: str
    fails_if: str


RULES = (
    QualityRule(0, "too_short", "n_words < 20"),
    QualityRule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    QualityRule(2, "many_symbols", "10 * n_symbols > n_words"),
    QualityRule(3, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    QualityRule(4, "shouting", "100 * n_capitals > 60 * n_letters"),
    QualityRule(5, "few_letters", "2 * n_letters < word_chars"),
    QualityRule(
        6, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"
    ),
    QualityRule(7, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    QualityRule(8, "teasers", "100 * n_ellipsis_lines > 30 * n_lines"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps a text that fails no `fatal` rule and at most `tolerated` of the `minor` ones."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 1
    rules: Sequence[QualityRule] = RULES

    def __post_init__(self):
        if unknown := {*self.fatal, *self.minor} - {rule.name for rule in self.rules}:
            raise ValueError(
                f"policy {self.version} names unknown rules {sorted(unknown)}"
            )

    def _mask(self, names: tuple[str, ...]) -> int:
        return sum(1 << rule.bit for rule in self.rules if rule.name in names)

    def keeps(self, failures: Column) -> Column:
        """Whether a text with these failure bits stays."""
        minor_failures = F.bit_count(failures.bitwiseAND(self._mask(self.minor)))
        return (failures.bitwiseAND(self._mask(self.fatal)) == 0) & (
            minor_failures <= self.tolerated
        )

    def regains(self, failures: Column, bit: Column) -> Column:
        """Whether a text with these failure bits goes, but would stay without the rule that has this bit."""
        return self.keeps(failures.bitwiseAND(F.bitwise_not(bit))) & ~self.keeps(
            failures
        )


BASE_POLICY = QualityPolicy(1, fatal=("too_short", "repeated_passages"))
WEB_POLICY = QualityPolicy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "repeated_lines",
        "shouting",
        "few_letters",
    ),
    minor=("odd_word_length", "bullet_list", "teasers"),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once, even where the body uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _repeated_window_starts(windows: Column) -> Column:
    """The sorted positions of the windows that occur more than once."""

    def among(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            return entry.window.isin(
                F.get(ordered, place - 1).window, F.get(ordered, place + 1).window
            )

        return F.sort_array(F.filter(ordered, has_twin).start)

    placed = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    return _let(F.sort_array(placed), among)


def _count_covered_words(starts: Column) -> Column:
    """How many words the windows at the sorted `starts` cover between them."""
    fresh = F.transform(
        starts,
        lambda start, n: F.least(start - F.get(starts, n - 1), F.lit(_REPEAT_WINDOW)),
    )
    return F.aggregate(fresh, F.lit(0), lambda total, words: total + words)


def _count_repeated_words(words: Column) -> Column:
    firsts = F.slice(words, 1, F.size(words) - _REPEAT_WINDOW + 1)
    # Windows that differ in a hash of half their words are distinct, which spares most texts the sort.
    sketches = F.transform(
        firsts,
        lambda first, n: F.xxhash64(first, words[n + 2], words[n + 5], words[n + 7]),
    )
    all_distinct = (
        F.size(F.array_distinct(sketches)) == F.size(words) - _REPEAT_WINDOW + 1
    )
    windows = F.transform(
        firsts, lambda _, n: F.concat_ws(" ", F.slice(words, n + 1, _REPEAT_WINDOW))
    )
    covered = _let(_repeated_window_starts(windows), _count_covered_words)
    return (
        F.when(F.size(words) <= _REPEAT_WINDOW, 0)
        .when(all_distinct, 0)
        .otherwise(covered)
    )


def _parts(text: Column) -> Column:
    """What several measurements share. Kinds of characters are counted among the few that are not a-z or space."""
    unspaced = reduce(
        lambda rest, space: F.replace(rest, F.lit(space)), "\t\n\v\f\r ", text
    )
    return F.struct(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "").alias("unusual"),
        F.length(unspaced).alias("word_chars"),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return _let(
        F.rtrim(line, F.lit(" \t\v\f\r")),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _compute_metrics(parts: Column) -> Column:
    words = parts.words
    lines = parts.lines
    unusual = parts.unusual

    def lines_like(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": F.size(words),
        "word_chars": parts.word_chars,
        "n_symbols": F.regexp_count(unusual, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_letters": parts.word_chars
        - F.regexp_count(unusual, F.lit(r"[^\p{L}\p{M}]")),
        "n_capitals": F.regexp_count(unusual, F.lit(r"\p{Lu}")),
        "n_bullet_lines": lines_like(r"^\s*[-*•]\s"),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def add_quality_metrics(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add the measurements of `text`, and `failures` with the bit of each rule that it fails. Nothing is shuffled.

    n_words, word_chars: words, parted by ASCII white space, and the characters in them.
    n_symbols, n_letters, n_capitals: characters among `#*$%&|<>`, letters with their marks, and capitals.
    n_lines: lines with a word. Of those, n_dup_lines equal an earlier one, n_bullet_lines begin with a bullet
        and n_ellipsis_lines trail off.
    n_repeat_words: words in any run of eight that occurs more than once, the first time included.

    A null text is measured like an empty one: all zeros, and too short.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError(f"each rule needs a bit of its own from 0 to 62, got {bits}")
    measurements = _let(_parts(F.coalesce(F.col("text"), F.lit(""))), _compute_metrics)
    failed = (F.expr(f"IF({rule.fails_if}, {1 << rule.bit}L, 0L)") for rule in rules)
    return with_struct_fields(documents, measurements).withColumn(
        "failures",
        reduce(lambda mask, bit: mask.bitwiseOR(bit), failed, F.lit(0).cast("long")),
    )


def apply_policy(ledger: DataFrame, policy: QualityPolicy = WEB_POLICY) -> DataFrame:
    """Add the verdict `kept` and the `policy_version` that gave it."""
    return ledger.withColumns(
        {
            "kept": policy.keeps(F.col("failures")),
            "policy_version": F.lit(policy.version),
        }
    )


def _aggregate_by_failures(ledger: DataFrame) -> DataFrame:
    """Documents and words per combination of failures, which is all that reports need."""
    return ledger.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def ablate_rules(ledger: DataFrame, policy: QualityPolicy = WEB_POLICY) -> DataFrame:
    """Per rule: the documents `failing` it, and the documents and words that the policy would regain without it.

    An empty ledger gives no rows.
    """
    bits = F.create_map(
        *(F.lit(part) for rule in policy.rules for part in (rule.name, 1 << rule.bit))
    )
    cases = _aggregate_by_failures(ledger).select(
        "*", F.explode(bits).alias("rule", "bit")
    )
    regained = policy.regains(F.col("failures"), F.col("bit"))
    return cases.groupBy("rule").agg(
        F.expr("sum(IF(failures & bit != 0, documents, 0)) AS failing"),
        F.sum(F.when(regained, F.col("documents")).otherwise(0)).alias(
            "regained_documents"
        ),
        F.sum(F.when(regained, F.col("words")).otherwise(0)).alias("regained_words"),
    )


def explain_rejections(
    ledger: DataFrame, policy: QualityPolicy = WEB_POLICY
) -> DataFrame:
    """Add the `decisive_rule` without which a rejected text would stay, and that rule's `regained_documents` in all.

    Of several such rules, the policy's first is named. Both are null for a text that stays, or that the loss of no
    single rule would save. The ledger is read twice, so it should be a stored one.
    """
    saves = (
        F.when(policy.regains(F.col("failures"), F.lit(1 << rule.bit)), rule.name)
        for rule in policy.rules
    )
    # One row per rule, of which there are at most 63.
    costs = ablate_rules(ledger, policy).selectExpr(
        "rule AS decisive_rule", "regained_documents"
    )
    own = columns_except(ledger, costs.columns)
    named = ledger.select(*own, F.coalesce(*saves).alias("decisive_rule"))
    return named.join(F.broadcast(costs), "decisive_rule", "left").select(
        *own, *costs.columns
    )


def compare_policies(
    ledger: DataFrame, old: QualityPolicy, new: QualityPolicy
) -> DataFrame:
    """(kept_before, kept_after, documents, words): what changing from one policy to another would move."""
    verdicts = old.keeps(F.col("failures")).alias("kept_before"), new.keeps(
        F.col("failures")
    ).alias("kept_after")
    return (
        _aggregate_by_failures(ledger)
        .groupBy(*verdicts)
        .agg(*(F.sum(total).alias(total) for total in ("documents", "words")))
    )
