"""Grouping spelling variants: each word led to the common word that it misspells.

Two words are near if one inserted, deleted or replaced character tells them apart.
Every word's edits are generated and looked up in Bloom filters of the vocabulary,
one for each word length. Only edits that may be words are moved to be joined with
the vocabulary itself, which removes the filters' few false hits. Each near pair is
found once: from its longer word by a deletion, or by putting a later character in
the place of an earlier one.

The filters are broadcast, so their size has a limit. A larger vocabulary is
looked up in several passes, each with the filters of some lengths, or of a part of
the words of one length; only words that can have edits there take part in a pass.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.key_filters import BASE, Filters
from fleetscope.llm.texts import saved, table, text_bytes

#: The characters of words: small letters, and those from U+00C0 to U+00FF in either case.
ALPHABET = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
CAPITALS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: One in so many different words of a document loses a character, as a typing error would take it.
ERROR_EVERY = 199

MIN_LENGTH, MIN_COUNT = 6, 5
#: How many times more often the right form must occur.
FORM_FACTOR = 5

#: Words counted by a task before it passes its counts on.
HELD = 200_000
#: Words in one pass's filters, with 16 bits each: 32 MB.
MAX_KEYS = 1 << 24
#: Positions of words edited together.
POSITIONS = 4_096

INVERSE = np.uint64(pow(BASE, -1, 1 << 64))


def words_with_errors(docs: DataFrame, min_length: int, error_every: int = ERROR_EVERY) -> DataFrame:
    """``word`` and ``n``, its occurrences, for words of ``min_length`` characters or more.

    Only A-Z are lower-cased. If ``error_every`` divides the CRC-32 of
    ``<doc_id>:<word>``, that document's word lacks one character, chosen by the
    same number: errors whose right form is known, at the same places in every run.
    """
    pattern = re.compile(f"[{ALPHABET}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter = Counter()

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())], ["word", "n"]
            )

        for batch in batches:
            for doc_id, text in zip(*[c.to_pylist() for c in batch.columns]):
                found = pattern.findall(text.translate(CAPITALS).decode("utf-8", "replace"))
                start = crc32(f"{doc_id}:".encode())
                for word, n in Counter(found).items():
                    code = crc32(word.encode(), start)
                    if code % error_every == 0:
                        at = code % len(word)
                        word = word[:at] + word[at + 1 :]
                        if len(word) < min_length:
                            continue
                    totals[word] += n
                if len(totals) > HELD:
                    yield result()
                    totals.clear()
        yield result()

    counted = text_bytes(docs).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class WordCodes:
    """A list of words as one array of characters, with the codes that edits need.

    A word's code is the sum of its characters times powers of ``BASE``, modulo 2**64.
    """

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
        self.word = np.repeat(np.arange(len(words)), self.lengths)
        first = np.cumsum(self.lengths) - self.lengths
        self.place = np.arange(len(self.chars)) - first[self.word]
        powers = np.full(int(self.lengths.max(initial=0)) + 1, BASE, np.uint64)
        powers[0] = 1
        self.power = np.cumprod(powers)[self.place]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.chars * self.power, dtype=np.uint64)])
        #: Of each word, and of the characters before each place.
        self.codes = sums[first + self.lengths] - sums[first]
        self.before = sums[:-1] - sums[first][self.word]


def code_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes and lengths of words."""
    coded = WordCodes(words.to_pylist())
    return coded.codes, coded.lengths


def possible_edits(words: list[str], filters: Filters) -> Iterator[tuple[int, str]]:
    """Edits of ``words`` that may be in ``filters``, each with the number of its word."""
    coded, letters = WordCodes(words), np.array([ord(c) for c in ALPHABET], np.uint64)
    previous = np.concatenate([np.zeros(1, np.uint64), coded.chars[:-1]])
    for start in range(0, len(coded.chars), POSITIONS):
        these = slice(start, start + POSITIONS)
        word, place, char, power = (x[these] for x in (coded.word, coded.place, coded.chars, coded.power))
        whole, before = coded.codes[word], coded.before[these]
        shorter = before + (whole - before - char * power) * INVERSE
        hits = filters.may_have(shorter, coded.lengths[word] - 1)
        # Deleting any of several equal characters in a row gives the same word.
        hits &= (place == 0) | (char != previous[these])
        for i in np.flatnonzero(hits).tolist():
            text = words[word[i]]
            yield int(word[i]), text[: place[i]] + text[place[i] + 1 :]
        at, letter = np.nonzero(letters > char[:, None])
        replaced = whole[at] + (letters[letter] - char[at]) * power[at]
        for i in np.flatnonzero(filters.may_have(replaced, coded.lengths[word[at]])).tolist():
            text, cut = words[word[at[i]]], place[at[i]]
            yield int(word[at[i]]), text[:cut] + ALPHABET[letter[i]] + text[cut + 1 :]


def near_pairs(words: DataFrame, max_keys: int = MAX_KEYS) -> DataFrame:
    """Pairs of near words, each once: ``word``, ``n``, ``near`` and ``near_n``.

    ``words`` has distinct words of ``ALPHABET`` in ``word`` and their counts in ``n``.
    """
    sized = words.withColumn("length", F.char_length("word"))
    counts = {r["length"]: r["count"] for r in sized.groupBy("length").count().collect()}
    pairs = sized.sparkSession.createDataFrame([], "word string, n long, near string")
    for planned in Filters.planned(counts, max_keys):
        lengths = planned.lengths.tolist()
        shared = words.sparkSession.sparkContext.broadcast(
            planned.filled(sized.where(F.col("length").isin(lengths)).select("word"), code_words)
        )

        def probe(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in (batch.slice(i, 1_000) for i in range(0, batch.num_rows, 1_000)):
                    found = list(possible_edits(part.column("word").to_pylist(), shared.value))
                    rows = part.take(pa.array([i for i, _ in found], pa.int64()))
                    near = pa.array([text for _, text in found], pa.string())
                    yield pa.RecordBatch.from_arrays([*rows.columns, near], ["word", "n", "near"])

        able = sized.where(F.col("length").isin(sorted({*lengths, *[x + 1 for x in lengths]})))
        pairs = pairs.unionByName(able.select("word", "n").mapInArrow(probe, pairs.schema))
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.join(known, "near").select("word", "n", "near", "near_n")


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` with ``root``, the last of the words reached from ``word`` by ``form``.

    Every round doubles the steps taken. A form occurs several times as often as
    its word, so no path is long, and none returns.
    """
    paths = saved(forms.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        onward = paths.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = saved(paths.join(onward, "root", "left"))
        if longer.where("further is not null").isEmpty():
            break
        paths = longer.select("word", F.coalesce("further", "root").alias("root"))
    return forms.join(paths, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_variants(words: DataFrame, factor: int = FORM_FACTOR, max_keys: int = MAX_KEYS) -> DataFrame:
    """Each word with its right form and the root that a chain of forms ends in.

    A word's ``form`` is its near word that occurs most often (of several, the
    first in code-point order) if that occurs ``factor`` times as often as the word,
    else null. ``n_near`` counts near words; ``form_n`` is the form's count. An empty
    table gives no rows. ``factor`` must be above 1.
    """
    pairs = saved(near_pairs(words, max_keys))
    turned = pairs.select("near", "near_n", "word", "n").toDF(*pairs.columns)
    alone = words.selectExpr("word", "n", "cast(null as string) as near", "cast(null as long) as near_n")
    best = F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near"))
    grouped = (
        pairs.unionByName(turned)
        .unionByName(alone)
        .groupBy("word", "n")
        .agg(F.count("near").alias("n_near"), F.min(best).alias("best"))
    )
    found = -F.col("best.less") >= factor * F.col("n")
    forms = saved(
        grouped.select(
            "word", F.when(found, F.col("best.near")).alias("form"), "n", "n_near",
            F.when(found, -F.col("best.less")).alias("form_n"),
        )
    )
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")


def document_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that documents use at least five times, grouped by spelling.

    Null texts have no words; repeated documents count each time.
    """
    words = words_with_errors(table(spark, folder, "documents"), MIN_LENGTH)
    return group_variants(saved(words.where(F.col("n") >= MIN_COUNT)))
