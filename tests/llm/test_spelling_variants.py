"""Spelling variants equal those found by comparing every word with every edit."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from fleetscope.llm import spelling_variants as V


def edits(word: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b}
    for c in V.ALPHABET:
        found |= {a + c + b for a, b in cuts} | {a + c + b[1:] for a, b in cuts if b}
    return found - {word}


def expected_groups(words: dict[str, int]) -> list[tuple]:
    near = {w: edits(w) & words.keys() for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 5 * n else None
    rows = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return sorted(rows)


def made_up_words() -> dict[str, int]:
    """Words with misspellings of misspellings, and some of one repeated letter."""
    draw, words = random.Random(3), {}
    for _ in range(60):
        word, n = "".join(draw.choice("abcdéÿ") for _ in range(draw.randint(6, 9))), 40_000
        while n >= 5:
            words[word] = n
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "z", "éa"]) + word[at + 1 :]
            n //= draw.choice([3, 5, 8])
    return {w: n for w, n in words.items() if len(w) >= 6} | {"aaaaaa": 5, "aaaaaaa": 30, "b" * 3_000: 5, "b" * 3_001: 25}


@pytest.mark.parametrize("max_keys", [V.MAX_KEYS, 70])
def test_groups_equal_all_edits(spark, max_keys):
    words = made_up_words()
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    rows = V.group_variants(table, max_keys=max_keys).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == expected_groups(words)
    assert V.group_variants(table.limit(0)).collect() == []


def test_words_are_counted_with_their_errors(spark, odd_docs):
    # Made-up documents; every second word gets an error here.
    more = spark.createDataFrame([(99, "Élan ÉLANVITAL élanvital l'ORDINATEUR xordinateur×", "", "")], odd_docs.schema)
    docs = odd_docs.unionByName(more)
    expected = Counter()
    for row in docs.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", row["text"] or ""):
            word = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            code = crc32(f"{row['doc_id']}:{word}".encode())
            if code % 2 == 0:
                at = code % len(word)
                word = word[:at] + word[at + 1 :]
            if len(word) >= 6:
                expected[word] += 1
    rows = V.words_with_errors(docs, 6, error_every=2).collect()
    assert {r["word"]: r["n"] for r in rows} == dict(expected)


def test_filters_are_planned_in_passes():
    passes = V.Filters.planned({6: 10, 7: 25, 8: 3, 9: 4}, 12)
    assert [p.lengths.tolist() for p in passes] == [[6], [7], [7], [7, 8], [9]]
    assert all(int(np.sum(p.size)) <= 2 * 12 for p in passes)
