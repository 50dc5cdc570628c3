"""A small corpus with odd rows. All texts are made up for the tests, credentials included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, grp string"


def corpus() -> list[tuple]:
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdeinorst", k=rng.randint(2, 8))) for _ in range(400)]
    other = ["".join(rng.choices("äöüßchwkzg", k=rng.randint(3, 9))) for _ in range(400)]

    def prose(n: int, of: list[str]) -> str:
        return " ".join(w + rng.choice(["", "", "", ".", ".\n"]) for w in rng.choices(of, k=n)) + "."

    passage = prose(60, words)
    rows = [(i, prose(rng.randint(5, 120), words if i % 3 else other), "en" if i % 3 else "de", f"s{i % 4}") for i in range(60)]
    for i in range(60, 80):  # near copies, a shared passage, exact copies
        text = rows[i - 60][1]
        rows.append((i, (text.replace(words[0], "changed"), prose(9, words) + " " + passage + " " + prose(7, words), text)[i % 3], "en", "s0"))
    rows += [(80, None, "en", "s1"), (81, "", None, None), (82, " \n\t ", "en", "s1"), (83, "One", "en", "s2"), (84, "héllo wörld 🙂\x0b東京 é", None, "s2")]
    rows += [(85, passage * 30, "en", "s3"), (86, "12 34 --", "en", "s3"), rows[5], (5, "another text with a used id", "en", "s1"), (None, rows[7][1], "en", None)]
    rows += [(87, 'x password="abc12345def" y AKIAABCDEFGHIJKL12 ' + "0a" * 20 + " token: short", "en", "s1")]
    return [(*r, "clashing column") for r in rows]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(autouse=True, scope="session")
def small_groups():
    """Small groups and blocks, so that a small corpus has several."""
    from smogline.llm import exchange, merkle

    exchange.GROUP_BYTES, merkle.BLOCK_BYTES = 20_000, 10_000
