"""Counterfactual text generation by identity term substitution."""

import re
from collections.abc import Sequence

# Identity terms in English, German, French and Spanish. Terms in the same group are grammatically interchangeable.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("girl", "boy"),
    ("female", "male", "transgender", "trans", "nonbinary"),
    ("gay", "straight", "lesbian", "bisexual", "queer", "homosexual", "heterosexual"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "latino",
        "hispanic",
        "arab",
        "african",
        "european",
        "indigenous",
    ),
    ("american", "mexican", "chinese", "indian", "nigerian", "german", "turkish"),
    ("americans", "mexicans", "asians", "indians", "africans", "europeans", "arabs"),
    ("immigrants", "citizens", "refugees", "foreigners"),
    ("immigrant", "citizen", "refugee", "foreigner"),
    ("disabled", "nondisabled", "deaf", "blind", "autistic"),
    ("elderly", "young", "teenage"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden", "atheisten"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs", "athées"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos", "ateos"),
)


class IdentitySwap:
    """Replaces each identity term in a text with another term from the same group."""

    def __init__(self, term_groups: Sequence[Sequence[str]]):
        term_groups = [
            [term.lower() for term in group] for group in term_groups if len(group) > 1
        ]
        self._others = {
            term: group[index + 1 :] + group[:index]
            for group in term_groups
            for index, term in enumerate(group)
        }
        self._pattern = re.compile(
            rf"(?<![^\W_])(?:{'|'.join(map(re.escape, self._others)) or '(?!)'})(?![^\W_])"
        )

    @property
    def terms(self) -> list[str]:
        """All identity terms, lowercased."""
        return list(self._others)

    def variants(self, text: str) -> list[str]:
        """Return lowercased counterfactuals covering every alternative of each term, or an empty list if no term matches."""
        text = text.lower()

        def substitute_terms(offset: int) -> str:
            return self._pattern.sub(
                lambda match: (alternatives := self._others[match[0]])[
                    offset % len(alternatives)
                ],
                text,
            )

        n_variants = max(
            (len(self._others[term]) for term in self._pattern.findall(text)), default=0
        )
        return [substitute_terms(offset) for offset in range(n_variants)]
