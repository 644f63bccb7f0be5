"""Synthetic labelled sentences for bootstrapping the tagger. All names, numbers and keys are randomly generated.

Teams with annotated text of their own should train on that instead, or on both.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from nextbuy.config import SEED
from nextbuy.llm.filler import generate_word
from nextbuy.sources.workspace import create_local_dataframe

SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# A placeholder is a percent sign, an optional count and a code: 9 (digit), U (uppercase letter),
# u (uppercase letter or digit), h (hex digit), x (alphanumeric), N (name) or M (month).
_VALUE_TEMPLATES = {
    "person": ("%N %N", "%N %N", "%N %U. %N", "%N %N-%N"),
    "surname": ("%N", "%N %N"),
    "address": (
        *[
            f"%{n}9 %N {street_type}"
            for n in (1, 2, 3, 4)
            for street_type in "Street Avenue Road Lane Drive Boulevard".split()
        ],
        "%29 rue %N",
    ),
    "phone": ("(%39) %39-%49", "%39-%39-%49", "%39.%39.%49", "+%9 (%39) %39-%49"),
    "national_id": ("%39-%29-%49",),
    "bank_account": ("%2U%209", "%2U%29%4U%149", "%2U%29 %49 %49 %49 %49 %29"),
    "birth_date": (
        "%29/%29/%49",
        "%49-%29-%29",
        "%29.%29.%49",
        "%29 %M %49",
        "%M %29, %49",
    ),
    "secret": (
        "AKIA%16u",
        "AKIA%16u",
        "AKIA%16U",
        "ghp_%36x",
        "sk-%32x",
        "sk_live_%24x",
        "xoxb-%119-%24x",
        "AIza%35x",
    ),
    "password": ("%9%11h", "%9%17h", "%32h", "%40h", "%9%9x", "%20x", "%40x", "%N%49"),
    "harmless": (
        *(
            "%9",
            "%29",
            "%39",
            "%49",
            "%69",
            "%169",
            "%9.%9",
            "%9.%29.%9",
            "%39.%39.%29.%39",
            "%29.%29",
            "%49-%49",
        ),
        *(
            "%49-%29-%29",
            "%29/%29/%49",
            "%29 %M %49",
            "%M %29, %49",
            "(%49)",
            "%39-%39",
            "%2U-%2U %9.%9",
            "%N %N",
        ),
        *(
            "%N %N %N",
            "%20U",
            "%12U",
            "%4U",
            "%U%29",
            "%49 %49 %49 %49",
            "%N.%29@%N%9.example.com",
            "%29 %N",
        ),
    ),
    "checksum": ("%40h", "%32h", "%7h"),
}
# Label overrides. All other slots are labelled with their own name.
_KIND_OF_SLOT = {
    "surname": "person",
    "password": "secret",
    "harmless": None,
    "checksum": None,
}
_SENTENCE_TEMPLATES = (
    *[
        f"{title} {{surname}}"
        for title in (
            "Mr.",
            "Mrs.",
            "Ms.",
            "Dr.",
            "Prof.",
            "Herr",
            "Frau",
            "Mme",
            "Señora",
        )
    ],
    *[
        f"{prefix} {{person}}"
        for prefix in (
            "my name is",
            "My name is",
            "Name:",
            "Dear",
            "please contact",
            "signed by",
        )
    ],
    *[f"{prefix} {{address}}" for prefix in ("lives at", "Address:", "ship it to", "")],
    *[f"{prefix} {{phone}}" for prefix in ("call me on", "Phone:", "Tel.", "", "")],
    *[f"{prefix} {{national_id}}" for prefix in ("SSN:", "social security number", "")],
    *[f"{prefix} {{bank_account}}" for prefix in ("IBAN:", "pay into account", "")],
    *[
        f"{prefix} {{birth_date}}"
        for prefix in ("was born on", "born", "Date of birth:", "DOB:")
    ],
    *[f"{prefix} {{secret}}" for prefix in ("the key is", "", "", "", "")],
    *[
        f"{name}={{password}}"
        for name in ("password", "password", "pwd", "secret", "api_key", "token")
    ],
    *[
        f'{name} = "{{password}}"'
        for name in ("password", "secret", "api_key", "token", "token")
    ],
    *[f"{prefix} {{password}}" for prefix in ("Password:", "my password is", "Bearer")],
)
_HARD_NEGATIVE_TEMPLATES = (
    *[
        f"{prefix} {{harmless}}"
        for prefix in (
            "version",
            "published on",
            "see page",
            "it is",
            "sold by",
            "at",
            "to",
        )
    ],
    *["{harmless}"] * 9,
    *[f"{prefix} {{checksum}}" for prefix in ("commit", "checksum", "sha1 =", "md5:")],
    "the password must be changed",
    "a token of thanks",
    "the secret is out",
    "the name of the street",
    "was born in a small town",
    "please contact the office",
    "take the road north",
    "my password is too short",
)
_MONTHS = "January February March April May June July August September October November December".split()
_ALPHABETS = {
    "9": string.digits,
    "U": string.ascii_uppercase,
    "u": string.ascii_uppercase + string.digits,
    "h": "0123456789abcdef",
    "x": string.ascii_letters + string.digits,
}


def generate_synthetic_sentences(
    spark: SparkSession, n_sentences: int = 3000, seed: int = SEED
) -> DataFrame:
    """Generate labelled sentences, each containing one PII span or a hard negative that resembles PII."""
    rng = random.Random(seed)
    return create_local_dataframe(
        spark, [_generate_sentence(rng) for _ in range(n_sentences)], SCHEMA
    )


def _generate_sentence(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    prefix, _, rest = rng.choice(
        _SENTENCE_TEMPLATES if rng.random() < 0.6 else _HARD_NEGATIVE_TEMPLATES
    ).partition("{")
    slot, _, suffix = rest.partition("}")
    left_context = f"{_generate_filler_text(rng)} {prefix.lstrip()}".lstrip()
    value = _fill_template(rng.choice(_VALUE_TEMPLATES[slot]), rng) if slot else ""
    kind = _KIND_OF_SLOT.get(slot, slot)
    spans = [(kind, len(left_context), len(left_context) + len(value))] if kind else []
    return (
        f"{left_context}{value}{suffix}{rng.choice(['', '', ',', '.'])} {_generate_filler_text(rng)}",
        spans,
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        count, code = match.groups()
        if code in _ALPHABETS:
            return "".join(rng.choices(_ALPHABETS[code], k=int(count or 1)))
        return rng.choice(_MONTHS) if code == "M" else generate_word(rng).capitalize()

    return re.sub(r"%(\d*)([9UuhxNM])", expand_placeholder, template)


def _generate_filler_text(rng: random.Random) -> str:
    """Generate random words styled as prose, a heading, all-caps text or very short sentences."""
    words = [generate_word(rng, common_share=0.35) for _ in range(rng.randint(0, 8))]
    case_fns, punctuation = rng.choice(
        [
            *[([str.lower, str.lower, str.capitalize], ["", "", "", "", ",", "."])] * 4,
            ([str.capitalize], [""]),
            ([str.upper], ["", "!"]),
            *[([str.capitalize], [".", ".", ""])] * 2,
        ]
    )
    return " ".join(
        rng.choice(case_fns)(word) + rng.choice(punctuation) for word in words
    )
