import numpy as np
import pytest

SYLLABLES = {"en": ["the", "and", "ing", "wh", "er", "th"], "fr": ["que", "eau", "les", "é", "oi", "ne"],
             "de": ["sch", "ung", "ein", "ü", "keit", "der"]}


@pytest.fixture(scope="session")
def prose():
    """A function that invents prose for the tests: `count` words of made-up syllables."""
    def write(rng: np.random.Generator, count: int, lang: str = "en") -> str:
        return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 5))) for _ in range(count))
    return write
