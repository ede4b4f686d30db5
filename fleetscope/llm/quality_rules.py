"""Quality rules as a ledger: measure once, keep failure bits, decide by policy.

Every rule is evaluated once for each document. The ledger stores what was
measured and a bitmask with one bit for each failed rule. A policy is a named
set of rules, so that a new policy, or the effect of dropping a rule, is a
bitwise test on the ledger and never reads the texts again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.texts import map_column, table, text_bytes, with_other_columns

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\f\r"
WINDOW = 8

NAMES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
MEASURES = ", ".join(f"{name} long" for name in NAMES)

#: Rules by bit: a document fails a rule that is true of its measurements.
RULES = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > 3 * m["n_words"],
    "repeated_lines": lambda m: (m["n_lines"] >= 5) & (10 * m["n_dup_lines"] > 3 * m["n_lines"]),
    "short_words": lambda m: m["word_chars"] < 2 * m["n_words"],
    "long_words": lambda m: m["word_chars"] > 25 * m["n_words"],
}

#: Policies by version: the rules that each one enforces.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def measure(data: bytes) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    words = data.split()
    n = len(words)
    joined = b"".join(words)
    points = np.frombuffer(joined, np.uint8)
    chars = n and int(np.count_nonzero((points & 0xC0) != 0x80))
    symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    lines = [x for x in data.split(b"\n") if x.strip(SPACES)]
    repeated = 0
    if n > WINDOW:
        codes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
        windows = np.zeros(n - WINDOW + 1, np.uint64)
        for i in range(WINDOW):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[i : n - WINDOW + 1 + i]
            windows ^= windows >> np.uint64(31)
        ordered = np.sort(windows)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            starts = np.flatnonzero(np.isin(windows, twice))
            depth = np.zeros(n + 1, np.int64)
            depth[starts] += 1
            depth[starts + WINDOW] -= 1
            repeated = int(np.count_nonzero(np.cumsum(depth)))
    return n, chars, symbols, len(lines), len(lines) - len(set(lines)), repeated


def mask_of(policy: str) -> int:
    """The bits of the rules that ``policy`` enforces."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def failed_rules(measures: dict[str, Column]) -> Column:
    """A bit for each rule that the measurements fail."""
    bits = F.lit(0).cast("long")
    for i, fails in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(fails(measures), F.lit(1 << i)).otherwise(0).cast("long"))
    return bits


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, the measurements, and ``failed``.

    Bit i of ``failed`` is set when the i-th rule of ``RULES`` fails. A null or
    empty text has no words, measures 0 throughout and fails ``few_words``.
    Repeated rows each get their own row; other columns are not read.
    """
    measured = map_column(
        text_bytes(docs, id_col, text_col),
        "text",
        MEASURES,
        lambda: lambda texts: [measure(text) for text in texts],
    )
    return measured.withColumn("failed", failed_rules({name: F.col(name) for name in NAMES}))


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a ledger row breaks no rule of ``policy``."""
    return F.col(failed).bitwiseAND(F.lit(mask_of(policy)).cast("long")) == 0


def keep_good(docs: DataFrame, policy: str) -> DataFrame:
    """The rows of ``docs`` that break no rule of ``policy``, all columns unchanged.

    Repeated rows are judged one by one; an empty table stays empty.
    """

    def good(rows: DataFrame) -> DataFrame:
        text = F.coalesce("text", F.lit("")).cast("binary")
        schema = ", ".join(f"{name} long" for name in NAMES)
        measured = map_column(
            rows.withColumn("measured", text), "measured", schema, lambda: lambda texts: [measure(t) for t in texts]
        )
        failed = failed_rules({name: F.col(name) for name in NAMES})
        return measured.withColumn("failed", failed).where(passes(policy, "failed"))

    return with_other_columns(docs, good)


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of ``policy``: documents failing it, and failing it alone.

    ``n_only`` is how many documents the policy would win back without the
    rule. Ledger rows are first counted by their bitmask, of which there are at
    most two to the number of rules.
    """
    mask = F.lit(mask_of(policy)).cast("long")
    counts = rows.groupBy(F.col("failed").bitwiseAND(mask).alias("bits")).count()
    names = list(RULES)
    rules = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).cast("long").alias("bit"))
            for rule in POLICIES[policy]
        ]
    )
    return (
        counts.select("bits", "count", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.expr("if((bits & r.bit) != 0, count, 0)")).alias("n_failed"),
            F.sum(F.expr("if(bits = r.bit, count, 0)")).alias("n_only"),
        )
    )


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and verdict for every document."""
    rows = ledger(table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rest = [c for c in rows.columns if c not in first]
    return rows.select(*first, (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), *rest)
