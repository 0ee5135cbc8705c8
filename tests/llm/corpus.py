"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

COMMON_WORDS = {
    "en": "the and with which through house water should people thought where night little would",
    "de": "der und nicht durch zwischen wasser vielleicht menschen gedacht wohnung nacht klein würde",
    "nl": "het een niet tussen huis misschien mensen gedachte waarom zijn moeilijk zou altijd",
    "fr": "les avec beaucoup maison toujours peut-être gens pensée pourquoi nuit petit voudrait été",
    "es": "los con mucho casa siempre quizás gente pensamiento porque noche pequeño quería año",
}


def random_text(seed, num_words: int, lang: str = "en") -> str:
    """Generate reproducible random text from a language's common words."""
    return " ".join(
        random.Random(f"{seed}{lang}").choices(COMMON_WORDS[lang].split(), k=num_words)
    )


# Null, empty, blank and very long texts, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t "),
    (903, random_text("long", 30_000)),
    (904, "x" * 50_000),
    *[(905, random_text("twice", 40))] * 2,
    (905, random_text("same id", 40)),
    (None, random_text("no id", 40)),
    (None, None),
    (906, "Ünï 😀 漢字\x00 ǅ İK a\u00a0b"),
]


def make_documents(spark, rows: list[tuple]):
    """Create a DataFrame from (doc_id, text) rows."""
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df, *names: str):
    """Add the named columns, plus one whose name needs quoting, all set to "extra"."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*names, "odd.name"])
    )
