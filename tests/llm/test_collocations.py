"""Phrases and scores equal those of a plain count over all texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from fleetscope.llm import collocations as C


def expected_phrases(rows, max_words, min_count, top) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in found.items():
            longer = [
                n for q, n in found.items()
                if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            ]
            if not any(100 * n >= 50 * a for n in longer):
                cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), a, f[p[:k]], f[p[k:]]))
        for rank, (score, _, phrase, a, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), a, l, r, totals[lang], -score))
    return sorted(result)


def made_up_rows() -> list[tuple]:
    draw = random.Random(4)
    words = ["a", "b", "New", "york", "city", "é", "中文", "x\xa0y", "|"]
    texts = []
    for i in range(400):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", "\n", ". "]) for _ in range(40))
        texts.append((draw.choice(["en", "en", "fr", None]), text + "new york city hall" * (i % 3)))
    return [*texts, ("en", None), ("de", ""), (None, " .,\n"), ("en", "a " * 5_000), ("en", "a " * 5_000)]


@pytest.mark.parametrize(("max_words", "shard"), [(3, C.SHARD_BYTES), (3, 4_000), (4, 20_000), (2, 20_000)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, max_words, shard):
    monkeypatch.setattr(C, "SHARD_BYTES", shard)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(3)
    found = C.collocations(docs, max_words=max_words, top=60).collect()
    assert sorted(map(tuple, found)) == expected_phrases(rows, max_words, 10, 60)


def test_no_documents_have_no_phrases(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_scores_pass_64_bits(spark, monkeypatch):
    many = 4_000_000_000
    rows = [("en", "", 9 * many, 0), ("en", "a", many, 1), ("en", "b", many + 1, 1), ("en", "a b", many - 1, 2)]
    table = spark.createDataFrame(rows, "lang string, phrase string, f long, words int")
    monkeypatch.setattr(C, "frequent_phrases", lambda *_: table)
    row = C.collocations(spark.createDataFrame([], "lang string, text string")).first()
    assert row["score"] == 1_000_000 * (many - 1) ** 2 // (many * (many + 1))
