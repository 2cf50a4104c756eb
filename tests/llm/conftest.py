"""Small documents with odd rows, for tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, class string, component string, row int"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Texts made up for the tests: copies, near copies, shared passages, very long, empty and null ones."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéßñ") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, template = say(70), say(120).split()
    out: dict[int, str | None] = {i: say(rng.randint(1, 150)) for i in range(40)}
    for i in range(40, 60):  # near copies of one text, and exact copies of its start
        changed = list(template)
        for _ in range(i % 5):
            changed[rng.randrange(len(changed))] = rng.choice(words)
        out[i] = " ".join(changed)
    out |= {60: passage, 61: say(9) + " " + passage + " " + say(5), 62: say(3) + "\n" + passage, 63: "Ab  ab\tAB \n ab " * 60,
            64: "", 65: None, 66: " \n\t ", 67: "one", 68: "one", 69: say(30_000), 70: "x" * 450, 71: out[3], 72: out[3]}
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", None if t is None else len(t), "c", "k", 1)
            for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)
