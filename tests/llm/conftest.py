"""Made-up texts with copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int) -> str:
    """Invented words in sentences, some of them on lines of their own."""
    out = []
    for k in range(words):
        word = "".join(rng.choice(["ta", "re", "mi", "sol", "é", "ku", "nor"]) for _ in range(rng.randint(1, 4)))
        out.append(word.capitalize() if not k % 9 else word + (rng.choice([".\n", ". ", "! "]) if k % 9 == 8 else ""))
    return " ".join(out)


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    rows: dict[int, str | None] = {k: prose(rng, rng.choice([12, 70, 300])) for k in range(60)}
    passage = prose(rng, 90)
    long_text = rows[next(k for k, t in rows.items() if len(t) > 1500)]
    for k in range(60, 70):
        rows[k] = f"{prose(rng, 60)}\n{passage}\n{prose(rng, 40)}"  # a shared passage
    for k in range(70, 80):
        words = long_text.split(" ")
        words[rng.randrange(len(words))] = "other"
        rows[k] = " ".join(words)  # near copies
    rows |= {80: long_text, 81: long_text, 82: None, 83: "", 84: " \n\t ", 85: "one", 86: "ONE", 87: "la " * 3000,
             88: "x" * 5000, 89: "***\n***\n" + prose(rng, 60)}
    return rows


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(k, t, "en" if k % 3 else None, f"s{k % 4}" if k % 7 else None, len(t or "")) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
