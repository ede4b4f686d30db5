"""Rows that the tests of text preparation share."""

from __future__ import annotations

import random

import pytest

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards mix odd vials of jade".split()


def prose(seed: int, n: int) -> str:
    """Made-up text: ``n`` words in a random order that ``seed`` fixes."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ing", "ed", "ly"]) for _ in range(n))


@pytest.fixture(scope="session")
def made_up_text():
    return prose


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, copies, near copies, shared passages and odd characters."""
    base, passage = prose(1, 300), prose(2, 40)
    near = base.replace(base.split()[150], "changed", 1)
    texts = [base, base, near, None, "", " \n\t", "one", "one", "two words", passage, f"É{passage}ß中", "a" * 400]
    texts += [f"{prose(i, 60)} {passage} {prose(i + 50, 60)}" for i in range(10, 16)]
    texts += ["line one\nline one\n\n" * 9, prose(77, 20_000), "x\x0b  y z\r\n 12  '"]
    rows = [(i, text, "en", "word") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, code string, n_words string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
