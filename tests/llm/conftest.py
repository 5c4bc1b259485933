"""Made-up documents for the operators' tests: random words with copies, shared lines and odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(count: int = 120, seed: int = 5) -> list[str | None]:
    """Random texts with exact copies, copies with a few changed words, and passages that many share."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéfgÄhi", k=rng.randint(1, 7))) for _ in range(400)]
    shared = [" ".join(rng.choices(words, k=12)) + "." for _ in range(4)]
    texts: list[str | None] = [None, "", " \t\n", "one", "One two", "a\n\nb\n", "x" * 3000, "same line here\nsame line here"]
    while len(texts) < count:
        draw = rng.random()
        if draw < 0.25 and len(texts) > 20:
            copy = (rng.choice(texts[8:]) or "").split(" ")
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        else:
            lines = [" ".join(rng.choices(words, k=rng.randint(1, 30))) + rng.choice([".", "!", "", "  "])
                     for _ in range(rng.randint(1, 8))]
            if draw > 0.6:
                lines.insert(rng.randrange(len(lines) + 1), rng.choice([str.upper, str.lower, str])(rng.choice(shared)))
            texts.append(rng.choice(["\n", "\n", "\n\n"]).join(lines))
    return texts


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Texts by document id; the ids are neither dense nor in order."""
    made = made_up_texts()
    return {7 * ((i * 37) % len(made)) - 50: text for i, text in enumerate(made)}


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(i, text, None if i % 11 == 0 else "en", None if i % 5 == 0 else f"s{i % 4}", None) for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
