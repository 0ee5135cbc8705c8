"""Regex-based PII detection with validation, and synthetic examples for training a tagger on the remaining cases."""

import random
import re
import string
from collections.abc import Iterator

PII_KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

# A match counts only if group 1 is captured. The group is optional in the email and IP patterns so that
# they still consume the leading characters when it is absent, which keeps the search linear.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]+((?:\.[0-9]+){3})?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+([0-9][ ().0-9-]+[0-9])"),
}
_REQUIRED_CHARS = {
    "email": "@",
    "ip": string.digits,
    "card": string.digits,
    "phone": "+",
}

# Templates for each PII kind, with hard negatives (non-PII look-alikes) under None. Placeholders: `#` is a digit,
# `n` a number up to 255, `w` a word, `h` hexadecimal digits and `p` a punctuation mark.
_SYNTHETIC_FORMATS = {
    "email": [
        "w@w.w",
        "w.w@w.w",
        "w.##@w#.w.w",
        "w_w#@w-w.w",
        "w+w@w.w.w",
        "w[at]w.w",
        "w.w(at)w.w",
        "w @ w.w",
    ],
    "ip": ["n.n.n.n", "n.n.n.n", "n[.]n[.]n[.]n"],
    "card": [
        "#" * 16,
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
    ],
    None: [
        *[
            "#.#",
            "#.#.",
            "n",
            "####",
            "########",
            "####-##-##",
            "##:##",
            "#.#.n",
            "n,###",
            "n%",
            "n.##",
        ],
        *[
            "####-####",
            "####-####",
            "n-n",
            "#.##############",
            "n.######",
            "###-#-##-######-#",
            "###-#-###-#####-#",
        ],
        *[
            "####-##-## ##:##:##",
            "####-##-##T##:##:##Z",
            "##.##.####",
            "##/##/####",
            "#" * 10,
            "n,###,###",
            "(####)",
        ],
        *[
            '"hhhhh"',
            "hh",
            "w=hh",
            "wph",
            "w.w",
            "w.w.w",
            "w-w",
            "wpw",
            "pwp",
            "(w)",
            "@w",
            "w#",
        ],
    ],
}


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _is_valid(kind: str, candidate: str, checksums: bool) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in candidate.split(".")
        )
    digits = [int(char) for char in candidate if char.isdigit()]
    if kind == "phone":
        return 8 <= len(digits) <= 15
    return 16 <= len(digits) <= 19 and (not checksums or _passes_luhn(digits))


def find_pattern_spans(text: str, checksums: bool = True) -> Iterator[Span]:
    """Yield (kind, start, stop) spans in PII_KINDS order, then by start. Spans of different kinds may overlap.

    Matches are leftmost and non-overlapping within a kind. Invalid matches are dropped, not truncated: IP octets
    must be at most 255, phone numbers need 8 to 15 digits, and card numbers need 16 to 19 digits and, if
    `checksums` is set, a valid Luhn checksum.
    """
    for kind, pattern in _PATTERNS.items():
        if any(char in text for char in _REQUIRED_CHARS[kind]):
            for match in pattern.finditer(text):
                if match[1] and _is_valid(kind, match[0], checksums):
                    yield kind, *match.span()


def generate_synthetic_value(rng: random.Random) -> tuple[str | None, str]:
    """Return a random PII kind (None for a hard negative) and a synthetic value in one of its formats."""

    def expand_placeholder(char: str) -> str:
        match char:
            case "#":
                return rng.choice(string.digits)
            case "n":
                return str(rng.randrange(rng.choice([10, 256, 256, 256])))
            case "w":
                return "".join(
                    rng.choices(string.ascii_lowercase, k=rng.randint(2, 10))
                )
            case "h":
                return rng.randbytes(4).hex()
            case "p":
                return rng.choice(string.punctuation.replace("@", ""))
        return char

    kind = rng.choice([*PII_KINDS, None, None, None])
    value = "".join(map(expand_placeholder, rng.choice(_SYNTHETIC_FORMATS[kind])))
    return kind, value.upper() if rng.random() < 0.1 else value
