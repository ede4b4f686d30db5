"""Packing documents into training sequences of a fixed number of tokens.

Each document is cut into full sequences and a rest. The rests are packed by
their length histogram, never by sorting documents: lengths are placed from the
longest to the shortest, each into the packs that hold least so far, and equal
packs are kept as one pattern with a count. Every rest then finds its place by
its rank among the rests of its length. Where a pattern would leave padding, its
rests are cut into powers of two, which fill sequences exactly.
"""

from __future__ import annotations

import struct
from bisect import bisect_right
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.texts import saved, table
from fleetscope.llm.word_tokens import END_ID, id_code, read_tokenizer, token_ids

SIZE = 2048
#: Padding that a sequence may have, as a share of its size.
SLACK = 0.01
#: Parts in which the rests of one length are ranked.
SALTS = 64

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)


def powers(length: int) -> list[int]:
    """The powers of two that sum to ``length``, largest first."""
    return [1 << i for i in reversed(range(length.bit_length())) if length >> i & 1]


def patterns(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Packs as tuples of lengths with their counts, by shortest-pack-first."""
    packs, spaces = defaultdict(list), 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            space = spaces.bit_length() - 1
            if space < length:
                space, (pattern, count) = size, ((), left)
            else:
                pattern, count = packs[space].pop()
            used = min(left, count)
            if count > used:
                packs[space].append((pattern, count - used))
            elif space < size and not packs[space]:
                spaces &= ~(1 << space)
            packs[space - length].append(((*pattern, length), used))
            spaces |= 1 << (space - length)
            left -= used
    return [pack for same in packs.values() for pack in same]


class Plan:
    """Where each rest goes, by its length and its rank within that length."""

    def __init__(self, histogram: dict[int, int], size: int, slack: float):
        self.size, ranks, self.sequences = size, defaultdict(int), 0
        self.runs = defaultdict(list)
        cut_up: dict[int, int] = defaultdict(int)
        for pattern, count in patterns(histogram, size):
            total, offset = sum(pattern), 0
            whole = size - total <= slack * size or total & (total - 1) == 0
            for length in pattern:
                place = (self.sequences, offset) if whole else (None, cut_up[length])
                self.runs[length].append((ranks[length], *place))
                ranks[length] += count
                offset += length
                if not whole:
                    cut_up[length] += count
            self.sequences += count * whole
        self.first_power, self.power_base, at = self.sequences, {}, 0
        for power in (1 << i for i in reversed(range((size - 1).bit_length()))):
            for length, count in cut_up.items():
                if length & power:
                    self.power_base[power, length] = at
                    at += power * count
        self.power_tokens = at
        self.sequences += at // size + len(powers(at % size))

    def in_power_sequence(self, at: int) -> tuple[int, int]:
        """Sequence and offset of a token of the cut rests; the last ones are powers."""
        sequence, offset = divmod(at, self.size)
        if at >= (at_last := self.power_tokens // self.size * self.size):
            for i, power in enumerate(powers(self.power_tokens - at_last)):
                if offset < power:
                    return self.first_power + sequence + i, offset
                offset -= power
        return self.first_power + sequence, offset

    def place(self, length: int, rank: int) -> list[tuple[int, int, int]]:
        """Length, sequence and offset of each piece of a rest."""
        runs = self.runs[length]
        start, sequence, offset = runs[bisect_right(runs, rank, key=lambda r: r[0]) - 1]
        if sequence is not None:
            return [(length, sequence + rank - start, offset)]
        nth = offset + rank - start
        return [
            (p, *self.in_power_sequence(self.power_base[p, length] + p * nth)) for p in powers(length)
        ]


def pack(
    docs: DataFrame, tokenizer: str, size: int = SIZE, end_id: int = END_ID, slack: float = SLACK
) -> DataFrame:
    """Pieces of documents with their place in sequences of ``size`` tokens.

    ``ids`` has a piece's token ids as little-endian unsigned 32-bit integers; the
    pieces of a sequence, joined in the order of ``offset``, are its tokens.
    ``tokenizer`` is the JSON text of a tokenizer that drops white space. Each
    document's ids end with ``end_id``, so an empty or null text is one token.
    A sequence is padded to ``size`` unless its length is a power of two.
    Repeated rows are packed once each; other columns are not read, and an empty
    table gives no pieces.
    """
    # Ids are stored and shuffled in two bytes where the vocabulary allows it.
    code = id_code(tokenizer, end_id)
    cuts = saved(
        token_ids(docs, tokenizer, code, end_id)
        .withColumn("doc_tokens", F.expr(f"length(ids) div {struct.calcsize(code)}"))
        .withColumn("n_full", F.expr(f"doc_tokens div {size}"))
        .withColumn("length", F.col("doc_tokens") % size)
        .withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    )
    groups = (
        cuts.groupBy("length", "salt")
        .agg(F.count("*").alias("n"), F.sum("n_full").alias("n_full"))
        .toPandas()
        .sort_values(["length", "salt"])
    )
    histogram = groups.groupby("length")["n"].sum()
    plan = Plan({int(k): int(v) for k, v in histogram.items() if k}, size, slack)
    before = groups.groupby("length")["n"].cumsum() - groups["n"]
    full_before = groups["n_full"].cumsum() - groups["n_full"] + plan.sequences
    base = {
        (int(k), int(s)): (int(b), int(f))
        for k, s, b, f in zip(groups["length"], groups["salt"], before, full_before)
    }
    known = docs.sparkSession.sparkContext.broadcast((plan, base))

    def place(frames):
        plan, base = known.value
        for frame in frames:
            rows = []
            for d in frame.itertuples(index=False):
                rank, sequence = base[d.length, d.salt]
                sequence += d.full_so_far - d.n_full
                pieces = [(size, sequence + i, 0) for i in range(d.n_full)]
                if d.length:
                    pieces += plan.place(d.length, rank + d.rank - 1)
                start, all_ids = 0, np.frombuffer(d.ids, f"<{code}").astype("<u4").tobytes()
                for length, *where in pieces:
                    ids = all_ids[4 * start : 4 * (start + length)]
                    rows.append((d.doc_id, start, length, ids, d.doc_tokens, *where))
                    start += length
            names = [x.split()[0] for x in PIECES.split(", ")]
            yield pd.DataFrame(rows, columns=names)

    group = Window.partitionBy("length", "salt").orderBy("doc_id", "ids")
    ranked = cuts.withColumns(
        {
            "rank": F.row_number().over(group),
            "full_so_far": F.sum("n_full").over(group.rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
    return ranked.mapInPandas(place, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with checksums of the ids."""
    pieces = pack(table(spark, folder, "documents"), read_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
