"""Small documents made up for these tests, with odd rows."""

import random

import pytest

WORDS = "stone river light winter garden copper signal market bridge candle forest harbour meadow pepper violet".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing", "ed", "er"]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    base = sentence(rng, 60)
    words = base.split()
    near = " ".join(words[:-2] + ["changed", "ending"])
    return [None, "", "   \t\n", "one", "two words", base, base, near, base.upper(), "a b c " * 50,
            "x\n\ny\nx\nx \n" * 3, "5 * 3 = 15 | <b>", "Über Éclair naïve déjà", "日本語 テキスト", "1234 5678",
            "it's <|endoftext|> here", "tail  spaces   x", sentence(rng, 30_000)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """One row per text, with a column whose name operators also use for results."""
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else f"s{i % 2}", "kept") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")
