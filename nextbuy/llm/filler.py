"""Generate pseudowords for synthetic training data, so that models learn form and context rather than vocabulary."""

import random

# Common short words in English, German, French and Spanish.
_COMMON_WORDS = "the of a and to in is was by at on for with it as der die und von le la de et à el y que en".split()
_CONSONANTS = [*"bcdfghjklmnprstvwz", "ch", "st", "tr", ""]
_VOWELS = [*"aeiouaeiouéü", "ai", "ou"]


def generate_word(rng: random.Random, common_share: float = 0.0) -> str:
    """Return a pronounceable word of random syllables, or a common real word with probability ``common_share``."""
    if rng.random() < common_share:
        return rng.choice(_COMMON_WORDS)
    n_syllables = rng.choice([1, 2, 2, 2, 3, 3, 3, 4, 5, 8])
    return "".join(
        rng.choice(_CONSONANTS) + rng.choice(_VOWELS) for _ in range(n_syllables)
    )
