"""Toxicity scores from two language models, one for each class of document.

Each class has a Kneser-Ney model of the letters of words. Both fall back on
the same short letter sequences, counted over all documents, so an expression
that neither class shows often says little for either. A document's evidence is
the difference of the two log-likelihoods per word; a logistic curve fitted on
labelled documents turns it into a probability.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.texts import map_column, saved, table, text_bytes

#: Letters in a sequence of the class models, and of the shared counts.
ORDER, SHARED = 5, 3
DISCOUNT = 0.75
#: Labelled documents of each class that the models are fitted on, at most.
MAX_PER_CLASS = 4_000
#: Words whose scores a task remembers before it starts afresh.
REMEMBERED = 700_000
#: Letters counted at a time.
BLOCK = 1 << 22

#: Bytes to 58 letters: case folded, other scripts by their low bits, the rest a space.
LETTERS = bytes(
    b | 32 if chr(b).isalpha() and b < 128 else 0xA0 | (b & 31) if b >= 128 else 32 for b in range(256)
)
CODES = np.array([0 if b == 32 else (b & 31) + 32 * (b >= 128) for b in range(256)], np.int64)


def words(data: bytes) -> list[bytes]:
    return data.translate(LETTERS).split()


def sequences(texts: list[list[bytes]]) -> Counter:
    """How often each sequence of ``ORDER`` letters occurs in words with their ends."""
    counts: Counter = Counter()
    for word, n in Counter(w for text in texts for w in text).items():
        padded = b" " * (ORDER - 1) + word + b" "
        for i in range(len(padded) - ORDER + 1):
            counts[padded[i : i + ORDER]] += n
    return counts


class SharedCounts:
    """Chances of a letter after two others, from the counts of all documents."""

    def __init__(self, counts: dict[int, int]):
        cube = np.full((64, 64, 64), 0.02)
        for code, n in counts.items():
            cube[code >> 12, code >> 6 & 63, code & 63] += n
        self.chances = cube / cube.sum(axis=2, keepdims=True)

    def __call__(self, letters: bytes) -> float:
        return float(self.chances[tuple(CODES[list(letters[-SHARED:])])])


class ClassModel:
    """A Kneser-Ney model of one class, above the shared counts."""

    def __init__(self, counts: dict[bytes, int], shared: SharedCounts):
        self.shared, self.levels = shared, []
        while len(next(iter(counts), b"")) > SHARED:
            total, kinds, shorter = defaultdict(int), defaultdict(int), defaultdict(int)
            for letters, n in counts.items():
                total[letters[:-1]] += n
                kinds[letters[:-1]] += 1
                shorter[letters[1:]] += 1
            self.levels.append((counts, total, kinds))
            counts = shorter

    def chance(self, letters: bytes, level: int = 0) -> float:
        """The chance of the last letter after the others."""
        if level == len(self.levels):
            return self.shared(letters)
        counts, total, kinds = self.levels[level]
        lower = self.chance(letters[1:], level + 1)
        if not (n := total.get(letters[:-1], 0)):
            return lower
        seen = max(counts.get(letters, 0) - DISCOUNT, 0)
        return (seen + DISCOUNT * kinds[letters[:-1]] * lower) / n


class Evidence:
    """Compares the two class models on texts."""

    def __init__(self, ordinary: dict[bytes, int], toxic: dict[bytes, int], shared: dict[int, int]):
        counts = SharedCounts(shared)
        self.models = [ClassModel(ordinary, counts), ClassModel(toxic, counts)]
        self.ratios: dict[bytes, float] = {}
        self.known: dict[bytes, float] = {}

    def ratio(self, letters: bytes) -> float:
        if letters not in self.ratios:
            ordinary, toxic = (m.chance(letters) for m in self.models)
            self.ratios[letters] = math.log(toxic / ordinary)
        return self.ratios[letters]

    def word(self, word: bytes) -> float:
        padded = b" " * (ORDER - 1) + word + b" "
        return sum(self.ratio(padded[i : i + ORDER]) for i in range(len(word) + 1))

    def __call__(self, text: list[bytes]) -> float:
        """The log-likelihood ratio per word; 0 without words."""
        if len(self.known) > REMEMBERED or len(self.ratios) > REMEMBERED:
            self.known.clear()
            self.ratios.clear()
        for word in set(text).difference(self.known):
            self.known[word] = self.word(word)
        return sum(map(self.known.__getitem__, text)) / max(len(text), 1)


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, each class weighing the same."""
    scale = x.std() or 1.0
    x = np.column_stack([x / scale, np.ones(len(x))])
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 1e-4 * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        beta += np.linalg.solve(curve, slope)
    return float(beta[0] / scale), float(beta[1])


def shared_counts(docs: DataFrame) -> dict[int, int]:
    """How often each short letter sequence occurs in all documents.

    ``docs`` comes from ``text_bytes``. Each task adds up its own texts, and
    there are at most 64 to the power of ``SHARED`` sequences.
    """

    def count(batches):
        total = np.zeros(64**SHARED, np.int64)
        for batch in batches:
            joined = b"  ".join(batch.column(0).to_pylist()).translate(LETTERS)
            for start in range(0, len(joined), BLOCK):
                codes = CODES[np.frombuffer(joined[start : start + BLOCK + SHARED - 1], np.uint8)]
                if len(codes) >= SHARED:
                    sequence = codes[:-2] << 12 | codes[1:-1] << 6 | codes[2:]
                    total += np.bincount(sequence, minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["code", "n"])

    rows = docs.select("text").mapInArrow(count, "code long, n long")
    return {r.code: r.n for r in rows.groupBy("code").agg(F.sum("n").alias("n")).collect()}


def fitting_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Texts of up to ``limit`` labelled documents of each class, by a hash of their id.

    ``fold`` 0 is set aside for the logistic curve.
    """
    code = F.xxhash64("doc_id")
    chosen = [
        labels.where(F.col("toxic") == side).select("doc_id", "toxic").orderBy(code, "doc_id").limit(limit)
        for side in (0, 1)
    ]
    picked = chosen[0].unionByName(chosen[1]).withColumn("fold", F.pmod(code, F.lit(4)))
    return docs.join(F.broadcast(picked), "doc_id")


def class_counts(sample: DataFrame) -> list[dict[bytes, int]]:
    """The letter sequences of the ordinary and of the toxic class, with counts."""

    def count(frames):
        totals = [Counter(), Counter()]
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"]):
                totals[toxic].update(sequences([words(text)]))
        for toxic, total in enumerate(totals):
            yield pd.DataFrame({"toxic": toxic, "letters": list(total), "n": list(total.values())})

    rows = sample.select("text", "toxic").mapInPandas(count, "toxic int, letters binary, n long")
    found: list[dict[bytes, int]] = [{}, {}]
    for row in rows.groupBy("toxic", "letters").agg(F.sum("n").alias("n")).collect():
        found[row.toxic][bytes(row.letters)] = row.n
    return found


def score_toxicity(docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_PER_CLASS) -> DataFrame:
    """One row per document: ``doc_id`` and ``score``, the chance that it is toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1, nulls ignored) of the
    documents to learn from; at most ``max_per_class`` of each class are used.
    Null and empty texts have an evidence of 0, which the fitted curve scores
    like any other. A quarter of the labelled documents is set aside for the curve;
    where one part or the other lacks a class, all of them serve for both. Without
    labelled texts of both classes every score is 0. Repeated documents each get
    their row, and an empty table gives none.
    """
    texts = text_bytes(docs)
    sample = saved(fitting_sample(texts, labels, max_per_class))
    ordinary, toxic = class_counts(sample.where("fold <> 0"))
    if not ordinary or not toxic:
        ordinary, toxic = class_counts(sample)
    if not ordinary or not toxic:
        return texts.select("doc_id", F.lit(0.0).alias("score"))
    evidence = Evidence(ordinary, toxic, shared_counts(texts))
    context = docs.sparkSession.sparkContext
    model = context.broadcast(evidence)

    def weigh():
        return lambda rows: [(model.value(words(text)),) for text in rows]

    weighed = map_column(sample.select("toxic", "fold", "text"), "text", "x double", weigh).toPandas()
    held = weighed[weighed["fold"] == 0]
    if held["toxic"].nunique() < 2:
        held = weighed
    slope, intercept = logistic(held["x"].to_numpy(float), held["toxic"].to_numpy(float))
    chance = 1 / (1 + F.exp(-(F.col("x") * slope + intercept)))
    return map_column(texts, "text", "x double", weigh).select("doc_id", chance.alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from four fifths of the labels.

    ``held_out`` marks the documents whose labels took no part.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, folder, "labels").where(~held_out)
    scores = score_toxicity(table(spark, folder, "documents"), labels)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
