"""Finding phrases: words that occur together far more often than apart.

Documents are read in shards of one language. A shard's words become numbers, and
an index of its suffixes, sorted by their first words, holds every phrase as one
interval of rows. All phrases grow by a word at a time: a row belongs to a longer
phrase if it is in an interval itself and the row of the following suffix is in
one too, which are the phrase without its last and without its first word.

Counts are summed over the shards. A phrase cannot be frequent if a part of it is
not, so frequent phrases decide which ones grow by a word in the next pass. Most
phrases are rare, and only short codes of them are moved and summed: a shard sends
each range of codes in one row, sorted, as the gaps between them. The codes with
enough occurrences go into a Bloom filter; the next pass moves the phrases that it
lets through as text, whose exact counts remove all false hits. The filter has a
fixed greatest size: with more codes than that, more rare phrases are moved.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.key_filters import BASE, Filters, mixed
from fleetscope.llm.texts import saved, table
from fleetscope.llm.token_files import pack_numbers, unpack_numbers
from fleetscope.session import run_folder

MAX_WORDS, MIN_COUNT, TOP = 3, 10, 2_000
#: A phrase is part of a longer one if that has at least this percentage of its occurrences.
PART_OF = 50

#: Bytes of text in a shard, and frequent phrases in a filter (32 MB).
SHARD_BYTES = 8 << 20
MAX_KEYS = 1 << 24

#: Bits of a phrase's code within its range: far more codes than a range has phrases.
RANGE_BITS = 25
#: What shards send: phrases and their counts, or packed codes of a range and how many there are.
COUNTED = "lang string, phrase binary, f long, range long, gaps binary, counts binary"
NAMES = [column.split()[0] for column in COUNTED.split(", ")]

WHITE, BREAK, CHAR = range(3)
KINDS = np.full(256, CHAR, np.uint8)
KINDS[list(b" \t")] = WHITE
KINDS[list(b".,;:!?\n\v\f\r")] = BREAK
CAPITALS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def code_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes and lengths, in bytes, of large binary values."""
    codes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in (texts[i : i + 20_000] for i in range(0, len(texts), 20_000)):
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64)
        first, lengths = offsets[:-1] - offsets[0], np.diff(offsets)
        data *= powers(np.arange(len(data)) - np.repeat(first, lengths))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data, dtype=np.uint64)])
        codes.append(sums[first + lengths] - sums[first])
        sizes.append(lengths)
    return np.concatenate(codes), np.concatenate(sizes)


def powers(exponents: np.ndarray) -> np.ndarray:
    """Powers of the codes' base, modulo 2**64."""
    table = np.full(int(exponents.max(initial=0)) + 1, BASE, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)[exponents]


class PhraseIndex:
    """The words of a text, and its suffixes in the order of their first ``depth`` words."""

    def __init__(self, text: bytes, depth: int):
        data = np.frombuffer(text.translate(CAPITALS), np.uint8)
        kinds = KINDS[data]
        chars = kinds == CHAR
        starts = np.flatnonzero(chars & ~np.concatenate([[False], chars[:-1]]))
        kept = data[chars]
        offsets = np.append(np.cumsum(chars)[starts] - 1, len(kept)) if len(starts) else np.zeros(1, int)
        buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(kept)]
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
        self.words, self.n_words = words.dictionary, len(starts)
        numbers = words.indices.to_numpy(zero_copy_only=False)
        # A zero stands for each place where a phrase cannot go on.
        breaks = np.cumsum(kinds == BREAK)[starts]
        cut = np.diff(breaks, prepend=breaks[:1]) > 0
        self.symbols = np.zeros(len(numbers) + int(cut.sum()) + depth, np.int32)
        self.symbols[np.arange(len(numbers)) + np.cumsum(cut)] = numbers + 1
        last, at = len(self.symbols) - 1, np.arange(len(self.symbols))
        firsts = [self.symbols[np.minimum(at + i, last)] for i in range(depth)]
        base = len(self.words) + 1
        if base**depth < 1 << 63:
            # One number for all first words sorts faster.
            self.order = np.argsort(sum(x.astype(np.int64) * base**i for i, x in enumerate(reversed(firsts))))
        else:
            self.order = np.lexsort(firsts[::-1])
        rows = np.empty_like(self.order)
        rows[self.order] = at
        #: The row of the suffix that starts one word later.
        self.following = rows[np.minimum(self.order + 1, last)]

    def grown(self, labels: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases longer by a word than those that ``labels`` gives the rows, or single words.

        Returns the rows' new labels (-1: no phrase), where in the text each phrase
        first stands, and how often it occurs.
        """
        if labels is None:
            earlier = later = self.symbols[self.order] - 1
        else:
            earlier, later = labels, labels[self.following]
        rows = np.flatnonzero((earlier >= 0) & (later >= 0))
        new = np.ones(len(rows), bool)
        new[1:] = (np.diff(earlier[rows]) != 0) | (np.diff(later[rows]) != 0)
        labels = np.full(len(earlier), -1)
        labels[rows] = np.cumsum(new) - 1
        return labels, self.order[rows[new]], np.diff(np.append(np.flatnonzero(new), len(rows)))

    def texts(self, heads: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` words that start at ``heads``."""
        words = [self.words.take(pa.array(self.symbols[heads + i] - 1)) for i in range(length)]
        return pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary()))

    def codes(self, heads: np.ndarray, length: int) -> np.ndarray:
        """Codes of the phrases of ``length`` words that start at ``heads``."""
        codes, sizes = code_texts(self.words)
        after = powers(sizes)
        joined = np.zeros(len(heads), np.uint64)
        for i in reversed(range(length)):
            word = self.symbols[heads + i] - 1
            joined = codes[word] + joined * after[word] * np.uint64(BASE)
        return joined


def short_codes(codes: np.ndarray, ranges: int) -> np.ndarray:
    """Codes of ``RANGE_BITS`` bits in one of so many ranges, which their upper bits name."""
    codes = mixed(codes)
    number = (codes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    return number << np.uint64(RANGE_BITS) | codes & np.uint64((1 << RANGE_BITS) - 1)


def summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in ascending order with their total counts."""
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.diff(codes, prepend=codes[:1] + np.uint64(1)))
    return codes[first], np.add.reduceat(counts[order], first) if len(first) else counts


def count_shard(
    lang: str, text: bytes, length: int, frequent: Filters | None, grow: bool, ranges: int
) -> Iterator[pa.RecordBatch]:
    """Phrases of one shard, in the columns of ``COUNTED``.

    Phrases of ``length`` words that ``frequent`` lets through come as text with
    their counts; if ``grow`` is set, those of one word more, made up of such
    phrases, come as one row for each range of codes.
    """
    index = PhraseIndex(text, length + grow)
    own = np.uint64(crc32(lang.encode()) * BASE % 2**64)
    # The number of all words stands beside an empty phrase.
    labels, phrases, counts = None, pa.array([b""], pa.large_binary()), np.array([index.n_words])
    if length:
        for _ in range(length):
            labels, heads, counts = index.grown(labels)
        codes = short_codes(index.codes(heads, length) + own, ranges)
        kept = frequent.may_have(codes, np.full(len(heads), length))
        phrases, counts = index.texts(heads[kept], length), counts[kept]
        labels = np.where(np.append(kept, False)[labels], labels, -1)
    for i in range(0, len(counts), 50_000):
        part = phrases[i : i + 50_000].cast(pa.binary())
        empty = [pa.nulls(len(part), t) for t in (pa.int64(), pa.binary(), pa.binary())]
        columns = [pa.array([lang] * len(part), pa.string()), part, pa.array(counts[i : i + 50_000]), *empty]
        yield pa.RecordBatch.from_arrays(columns, NAMES)
    if grow:
        _, heads, counts = index.grown(labels)
        codes, counts = summed(short_codes(index.codes(heads, length + 1) + own, ranges), counts)
        numbers = codes >> np.uint64(RANGE_BITS)
        starts = np.flatnonzero(np.diff(numbers, prepend=numbers[:1] + np.uint64(1)))
        rows = []
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(codes)]):
            gaps = np.diff(codes[a:b], prepend=numbers[a] << np.uint64(RANGE_BITS))
            rows.append((None, None, b - a, int(numbers[a]), b"".join(pack_numbers(gaps)), b"".join(pack_numbers(counts[a:b]))))
        types = [pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], NAMES)


def count_shards(texts: DataFrame, length: int, frequent: Filters | None, grow: bool, ranges: int) -> DataFrame:
    """The results of ``count_shard`` for all ``texts``."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang in list(held):
                yield from count_shard(lang, b"\n".join(held.pop(lang)), length, shared.value, grow, ranges)

        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                for lang, text in zip(*[c.to_pylist() for c in part.columns]):
                    held[lang].append(text)
                    size += len(text)
                if size > SHARD_BYTES:
                    yield from counted()
                    size = 0
        yield from counted()

    return texts.mapInArrow(count, COUNTED)


def frequent_codes(counted: DataFrame, min_count: int) -> DataFrame:
    """The ``code`` of phrases that may occur ``min_count`` times in all shards."""

    def add_up(shards: pa.Table) -> pa.Table:
        codes, counts = [], []
        for row in shards.to_pylist():
            n, control = row["f"], -(-row["f"] // 4)
            gaps, amounts = (unpack_numbers(row[c][:control], row[c][control:], n) for c in ("gaps", "counts"))
            codes.append(np.cumsum(gaps, dtype=np.uint64) + np.uint64(row["range"] << RANGE_BITS))
            counts.append(amounts.astype(np.int64))
        found, totals = summed(np.concatenate(codes), np.concatenate(counts))
        return pa.table({"code": found[totals >= min_count].view(np.int64)})

    shards = counted.where("range is not null").select("range", "f", "gaps", "counts")
    return shards.groupBy("range").applyInArrow(add_up, "code long")


def frequent_phrases(texts: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """``lang``, ``phrase``, ``f`` and ``words`` of all phrases that occur ``min_count`` times.

    The number of all words of each language is there as an empty phrase.
    """
    phrases, frequent, work = None, None, run_folder(texts.sparkSession, "phrases")
    # As many ranges of codes as shards, so that one range has about as many codes as a shard.
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // SHARD_BYTES + 1
    for length in range(max_words + 1):
        # A written table takes far less room than a checkpoint of its rows.
        count_shards(texts, length, frequent, length < max_words, ranges).write.parquet(f"{work}/{length}")
        counted = texts.sparkSession.read.parquet(f"{work}/{length}")
        text = F.col("phrase").cast("string").alias("phrase")
        level = counted.where("phrase is not null").groupBy("lang", text).agg(F.sum("f").alias("f"))
        level = saved(level.where((F.col("f") >= min_count) | (F.col("phrase") == "")))
        level = level.withColumn("words", F.lit(length))
        phrases = level if phrases is None else phrases.unionByName(level)
        if length < max_words:
            codes = saved(frequent_codes(counted, min_count))
            keys = min(max(codes.count(), 1), MAX_KEYS)

            def code(column: pa.Array, length=length) -> tuple[np.ndarray, np.ndarray]:
                return column.to_numpy().view(np.uint64), np.full(len(column), length + 1)

            frequent = Filters.planned({length + 1: keys}, MAX_KEYS)[0].filled(codes, code)
    return phrases


def collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    part_of: int = PART_OF,
    top: int = TOP,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of two to ``max_words`` words of each language.

    A phrase with ``a`` occurrences is cut in two after each of its words; its score
    is the lowest ``1,000,000 * a * a / (l * r)``, rounded down, where ``l`` and ``r``
    count its parts. Phrases below ``min_count``, and those that mostly occur inside a
    longer one, are left out. ``n`` counts all words of the language. A null language
    is ``und``, a null text is empty, repeated rows count each time, other columns are
    not read, and an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), text.alias("text"))
    phrases = frequent_phrases(texts, max_words, min_count)
    known = phrases.where((F.col("words") > 0) & (F.col("words") < max_words)).drop("words")

    def part(first: int | Column, count: int | Column) -> Column:
        return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")

    long = phrases.where("words > 1")
    cuts = long.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    # A word is part of as many rows as it has frequent neighbours, not as it has occurrences.
    for side, name in ((part(1, F.col("cut")), "l"), (part(F.col("cut") + 1, F.col("words")), "r")):
        counts = known.select("lang", F.col("phrase").alias("part"), F.col("f").alias(name))
        cuts = cuts.withColumn("part", side).join(counts, ["lang", "part"]).drop("part")
    # Products of counts pass 64 bits.
    a, l, r = (f"cast({c} as decimal(16,0))" for c in "flr")
    score = F.expr(f"(1000000 * {a} * {a}) div ({l} * {r})")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    scored = cuts.groupBy("lang", "phrase", F.col("f").alias("a")).agg(lowest)

    sizes = F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")
    inner = long.where("words > 2").select("*", sizes)
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("from"))
    longest = inner.groupBy("lang", part(F.col("from"), F.col("size")).alias("phrase")).agg(F.max("f").alias("around"))
    own = scored.join(longest, ["lang", "phrase"], "left")
    own = own.where(F.coalesce(100 * F.col("around") < part_of * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = phrases.where("words = 0").select("lang", F.col("f").alias("n"))
    return best.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score"
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest two- and three-word phrases of the documents, per language."""
    return collocations(table(spark, folder, "documents"))
