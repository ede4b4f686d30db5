"""Removing text that an earlier document already has, byte for byte.

A byte goes when a string of ``LENGTH`` bytes around it also starts in a document
with a smaller id. Such strings are found by sorting suffixes with the
difference-cover algorithm: triples at two of three positions are sorted and
named, the names are sorted in turn, the other suffixes are merged in, and
neighbours with a common prefix of ``LENGTH`` bytes form one class.

Suffixes never need to be compared across the whole corpus. Every string of
``LENGTH`` bytes has an anchor, the sequence of ``GRAM`` bytes in it with the
smallest hash, and equal strings have equal anchors. Text is therefore cut into
pieces with one anchor each and dealt out by it; text whose anchors occur in one
document only cannot repeat and stays where it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import bloom
from fleetscope.llm.texts import map_column, saved, table, text_bytes, with_length, with_other_columns

LENGTH = 50
#: Shorter anchors recur by chance in a large corpus, and longer ones make more and shorter pieces.
GRAM = 24
#: Bytes of text that are hashed at a time.
CHUNK = 1 << 20
#: Bytes of text whose pieces a task gathers before sending them on.
SLICE = 4 << 20
#: Bytes of pieces that are sorted together, with all pieces of an anchor.
SORTED = 1 << 16
#: Buckets for each shuffle partition of the session: more make smaller sorts.
BUCKETS = 4
#: The table of repeated anchors has a bit for every eighth byte of text, within these bounds.
MIN_BITS, MAX_BITS = 20, 29

#: What goes with each piece: low bits of its anchor, its document, and where it starts.
NUMBERS = np.dtype([("anchor", np.uint32), ("doc", np.int64), ("start", np.uint32)])

MIX = np.uint64(0x9E3779B97F4A7C15)
MIX_2 = np.uint64(0xC2B2AE3D27D4EB4F)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The start positions of all suffixes of an integer sequence, in sorted order."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    padded = np.append(text.astype(np.int64) + 1, [0, 0, 0])
    base = int(padded.max()) + 1
    sampled = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    if base < 1 << 20:
        triples = (padded[sampled] * base + padded[sampled + 1]) * base + padded[sampled + 2]
        order = np.argsort(triples)
        new = np.diff(triples[order]) != 0
    else:
        order = np.lexsort((padded[sampled + 2], padded[sampled + 1], padded[sampled]))
        new = np.any([np.diff(padded[sampled + i][order]) != 0 for i in range(3)], axis=0)
    names = np.empty(len(sampled), np.int64)
    names[order] = np.append(0, np.cumsum(new))
    if not new.all():
        order = suffix_order(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sampled[order]] = np.arange(1, len(sampled) + 1)
    ordered = sampled[order]
    ordered = ordered[ordered < n]

    width = len(sampled) + 2
    rest = np.arange(0, n, 3)
    rest_keys = padded[rest] * width + rank[rest + 1]
    by_key = np.argsort(rest_keys)
    rest, rest_keys = rest[by_key], rest_keys[by_key]
    ones, twos = ordered[ordered % 3 == 1], ordered[ordered % 3 == 2]
    before = np.searchsorted(padded[ones] * width + rank[ones + 1], rest_keys)
    # Ranks of a letter and the suffix after next: order by letter, next letter, rank.
    pairs_twos, pairs_rest = (padded[x] * base + padded[x + 1] for x in (twos, rest))
    if base * base * width >= 1 << 63:
        both = np.unique(np.concatenate([pairs_twos, pairs_rest]))
        pairs_twos, pairs_rest = np.searchsorted(both, pairs_twos), np.searchsorted(both, pairs_rest)
    before += np.searchsorted(pairs_twos * width + rank[twos + 2], pairs_rest * width + rank[rest + 2])
    result = np.empty(n, np.int64)
    slots = np.arange(len(rest)) + before
    taken = np.zeros(n, bool)
    taken[slots] = True
    result[slots], result[~taken] = rest, ordered
    return result


def first_holders(pieces: list[bytes], holders: np.ndarray) -> np.ndarray:
    """The smallest holder of each string of ``LENGTH`` bytes in the pieces.

    ``holders`` has the smallest document of each piece. The result has the
    strings of the first piece by position, then those of the next, and so on.
    """
    sizes = np.array([len(p) for p in pieces])
    text = np.empty(int((sizes + 1).sum()), np.int64)
    letters = np.ones(len(text), bool)
    letters[np.cumsum(sizes + 1) - 1] = False
    text[letters] = np.frombuffer(b"".join(pieces), np.uint8)
    # Each piece ends with a letter of its own, so that no comparison goes beyond it.
    text[~letters] = 256 + np.arange(len(pieces))
    strings = sizes - LENGTH + 1
    piece = np.repeat(np.arange(len(pieces)), strings)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(strings) - strings, strings)
    starts = np.repeat(np.cumsum(sizes + 1) - sizes - 1, strings) + within
    number = np.full(len(text), -1)
    number[starts] = np.arange(len(starts))

    order = number[suffix_order(text)]
    order = order[order >= 0]
    windows = np.lib.stride_tricks.sliding_window_view(text.astype(np.uint16), LENGTH)
    new = np.ones(len(order), bool)
    for at in range(1, len(order), CHUNK >> 2):
        here = order[at : at + (CHUNK >> 2)]
        past = order[at - 1 : at - 1 + len(here)]
        new[at : at + len(here)] = (windows[starts[here]] != windows[starts[past]]).any(axis=1)
    least = np.minimum.reduceat(holders[piece[order]], np.flatnonzero(new))
    result = np.empty(len(order), np.int64)
    result[order] = least[np.cumsum(new) - 1]
    return result


def anchored_runs(texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray, ...]]:
    """Runs of strings with one anchor, for some texts at a time.

    Gives the joined texts and, for each run, its anchor, the text's number, where
    the text and the run start in the joined texts, and how many strings it has.
    """
    at = 0
    while at < len(texts):
        upto, size = at, 0
        while upto < len(texts) and (size < CHUNK or upto == at):
            size += len(texts[upto])
            upto += 1
        joined = b"".join(texts[at:upto])
        lengths = np.array([len(t) for t in texts[at:upto]])
        ends = np.cumsum(lengths)
        if len(joined) >= LENGTH:
            eight = np.ndarray((len(joined) - 7,), "<u8", joined, strides=(1,)) * MIX
            eight ^= eight >> np.uint64(29)
            least = eight[: 8 - GRAM or None] * MIX_2
            least += eight[GRAM - 8 :]
            least *= MIX
            least ^= least >> np.uint64(32)
            window, reach = LENGTH - GRAM + 1, 1
            while 2 * reach <= window:
                least = np.minimum(least[:-reach], least[reach:])
                reach *= 2
            least = np.minimum(least[: len(least) - (window - reach)], least[window - reach :])
            new = np.append(True, least[1:] != least[:-1])
            new[np.minimum(ends[:-1], len(new) - 1)] = True
            # Strings that reach into the next text belong to none: cut the run before them.
            new[np.minimum(np.maximum(ends - LENGTH + 1, 0), len(new) - 1)] = True
            starts = np.flatnonzero(new)
            counts = np.diff(np.append(starts, len(least)))
            text = np.searchsorted(ends, starts, side="right")
            whole = starts + LENGTH <= ends[np.minimum(text, len(ends) - 1)]
            starts, counts, text = starts[whole], counts[whole], text[whole]
            counts = np.minimum(counts, ends[text] - starts - LENGTH + 1)
            anchors = least[starts] * MIX_2
            anchors ^= anchors >> np.uint64(31)
            yield joined, anchors, text + at, ends[text] - lengths[text], starts, counts
        at = upto


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``SLICE`` bytes, to bound a task's memory."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * SLICE / max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def bucket_of(anchors: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((anchors >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)


def repeated_anchors(texts: DataFrame, n_buckets: int, bits: int) -> np.ndarray:
    """A bit for each anchor, by its upper ``bits``, that is set if several texts have it.

    Each task finds the bits of one range of anchors, and all ranges are searched at
    once. The driver gets the finished bits only, whose number is bounded.
    """
    # The range is an anchor's upper bits; of the others, 32 tell the range's anchors apart.
    upper = min((n_buckets - 1).bit_length(), MIN_BITS - 3)
    n_ranges = 1 << upper

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs = [(r[1], r[2]) for r in anchored_runs(batch.column(0).to_pylist())]
            if not runs:
                continue
            anchors, owners = (np.concatenate(x) for x in zip(*runs))
            order = np.argsort(anchors)
            anchors, owners = anchors[order], owners[order]
            first = np.append(True, anchors[1:] != anchors[:-1])
            group = np.cumsum(first) - 1
            several = np.bincount(group, weights=owners != owners[first][group]) > 0
            anchors = anchors[first]
            columns = [np.arange(n_ranges, dtype=np.int32)]
            for chosen in (anchors[~several], anchors[several]):
                cuts = np.searchsorted(bucket_of(chosen, n_ranges), np.arange(n_ranges + 1))
                codes = (chosen >> np.uint64(32 - upper)).astype(np.uint32)
                columns.append([codes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "once", "more"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges: dict[int, tuple[list, list]] = {}
        for batch in batches:
            for bucket, *codes in zip(*(c.to_pylist() for c in batch.columns)):
                for part, found in zip(ranges.setdefault(bucket, ([], [])), codes):
                    part.append(np.frombuffer(found, np.uint32))
        for bucket, (once, more) in ranges.items():
            several = np.concatenate(more)
            codes = np.sort(np.concatenate([*once, several]))
            marks = np.zeros(1 << (bits - upper), bool)
            for found in (codes[1:][codes[1:] == codes[:-1]], several):
                marks[found >> np.uint32(32 - bits + upper)] = True
            columns = [pa.array([bucket], pa.int32()), pa.array([np.packbits(marks).tobytes()])]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "marks"])

    dealt = texts.select("text").mapInArrow(deal, "bucket int, once binary, more binary")
    found = dealt.repartitionById(n_ranges, "bucket").mapInArrow(find, "bucket int, marks binary")
    table = np.zeros((n_ranges, (1 << (bits - upper)) // 8), np.uint8)
    for row in found.collect():
        table[row.bucket] = np.frombuffer(row.marks, np.uint8)
    return table.ravel()


def spans_by_document(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """Byte spans packed into one row for each document."""
    order = np.argsort(docs, kind="stable")
    docs, pairs = docs[order], np.column_stack([starts, ends])[order].astype(np.int64)
    cuts = np.append(np.flatnonzero(np.append(True, docs[1:] != docs[:-1])), len(docs)) if len(docs) else [0]
    packed = [pairs[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
    return pa.RecordBatch.from_arrays([pa.array(docs[cuts[:-1]]), pa.array(packed, pa.binary())], ["doc_id", "spans"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: packed start and end pairs of bytes to remove.

    A document may have several rows, with overlapping spans, or none. ``docs``
    has ``doc_id`` and ``text`` in bytes.
    """
    spark = docs.sparkSession
    n_buckets = BUCKETS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_bytes = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = min(max((n_bytes // 8).bit_length(), MIN_BITS), MAX_BITS)
    shared = spark.sparkContext.broadcast(repeated_anchors(docs, n_buckets, bits))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = shared.value
        for batch in slices(batches):
            ids = batch.column(0).to_numpy()
            number: dict[bytes, int] = {}
            piece_of, parts = [], [np.empty((0, 4), np.int64)]
            for joined, anchors, text, text_starts, starts, counts in anchored_runs(batch.column(1).to_pylist()):
                place = anchors >> np.uint64(64 - bits)
                known = repeated[place >> np.uint64(3)] >> (7 - (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
                anchors, starts, sizes = anchors[known], starts[known], counts[known] + LENGTH - 1
                for start, end in zip(starts.tolist(), (starts + sizes).tolist()):
                    piece_of.append(number.setdefault(joined[start:end], len(number)))
                parts.append(
                    np.column_stack([anchors.view(np.int64), ids[text[known]], starts - text_starts[known], sizes])
                )
            piece = np.array(piece_of, np.int64)
            anchors, docs, starts, sizes = np.concatenate(parts).T
            least = np.full(len(number), np.iinfo(np.int64).max)
            np.minimum.at(least, piece, docs)
            # A piece that a smaller document of the slice has too is settled; the others go on.
            again = docs > least[piece]
            done = np.column_stack([docs, starts, starts + sizes])[again]
            anchors, docs, starts, sizes, piece = (x[~again] for x in (anchors, docs, starts, sizes, piece))
            buckets = bucket_of(anchors.view(np.uint64), n_buckets)
            order = np.argsort(buckets, kind="stable")
            cuts = np.searchsorted(buckets[order], np.arange(n_buckets + 1))
            numbers = np.empty(len(order), NUMBERS)
            for name, values in zip(NUMBERS.names, (anchors & 0xFFFFFFFF, docs, starts)):
                numbers[name] = values[order]
            pieces = list(number)
            chosen, sizes = [pieces[i] for i in piece[order].tolist()], sizes[order].astype(np.uint32)
            columns: list[list] = [[], [], [], [], []]
            for bucket, (a, b) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())):
                columns[0].append(bucket)
                columns[1].append(b"".join(chosen[a:b]))
                columns[2].append(sizes[a:b].tobytes())
                columns[3].append(numbers[a:b].tobytes())
                columns[4].append(done[bucket::n_buckets].tobytes())
            types = [pa.int32(), *[pa.binary()] * 4]
            names = ["bucket", "pieces", "sizes", "numbers", "done"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number: dict[bytes, int] = {}
        piece_of, parts = [], [np.empty(0, NUMBERS)]
        for batch in batches:
            done = np.concatenate([np.frombuffer(x, np.int64) for x in batch.column(4).to_pylist()]).reshape(-1, 3)
            yield spans_by_document(*done.T)
            for text, sizes, numbers in zip(*(batch.column(c).to_pylist() for c in (1, 2, 3))):
                at = 0
                for size in np.frombuffer(sizes, np.uint32).tolist():
                    piece_of.append(number.setdefault(text[at : at + size], len(number)))
                    at += size
                parts.append(np.frombuffer(numbers, NUMBERS))
        numbers = np.concatenate(parts)
        anchors, holders, starts = (numbers[name].astype(np.int64) for name in NUMBERS.names)
        if not len(anchors):
            return
        piece = np.array(piece_of)
        least = np.full(len(number), np.iinfo(np.int64).max)
        np.minimum.at(least, piece, holders)
        anchor = np.zeros(len(number), np.int64)
        anchor[piece] = anchors
        sizes = np.array([len(p) for p in number])
        strings = sizes - LENGTH + 1
        firsts = np.repeat(least, strings)
        # Pieces that are alone with their anchor are settled: only others can share strings.
        _, group, members = np.unique(anchor, return_inverse=True, return_counts=True)
        mixed = members[group] > 1
        pieces, offset = list(number), np.cumsum(strings) - strings
        order = np.flatnonzero(mixed)
        order = order[np.argsort(group[order], kind="stable")]
        last = np.append(group[order][1:] != group[order][:-1], True) if len(order) else mixed[:0]
        begin, total = 0, 0
        for i, (size, ends) in enumerate(zip(sizes[order].tolist(), last.tolist())):
            total += size
            if ends and total >= SORTED or i == len(order) - 1:
                chosen = order[begin : i + 1]
                found = first_holders([pieces[x] for x in chosen], least[chosen])
                within = np.arange(len(found)) - np.repeat(np.cumsum(strings[chosen]) - strings[chosen], strings[chosen])
                firsts[np.repeat(offset[chosen], strings[chosen]) + within] = found
                begin, total = i + 1, 0

        counts = strings[piece]
        owner = np.repeat(np.arange(len(piece)), counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        gone = firsts[offset[piece][owner] + within] < holders[owner]
        edge = np.append(True, owner[1:] != owner[:-1])
        opens = np.flatnonzero(gone & (edge | ~np.append(False, gone[:-1])))
        closes = np.flatnonzero(gone & (np.append(edge[1:], True) | ~np.append(gone[1:], False)))
        begin = starts[owner]
        yield spans_by_document(
            holders[owner[opens]], (begin + within)[opens], (begin + within)[closes] + LENGTH
        )

    schema = "bucket int, pieces binary, sizes binary, numbers binary, done binary"
    dealt = docs.select("doc_id", "text").mapInArrow(deal, schema)
    return dealt.repartitionById(n_buckets, "bucket").mapInArrow(sort, "doc_id long, spans binary")


def merged(spans: list[bytes] | None) -> list[list[int]]:
    """Packed spans as disjoint runs in order."""
    runs: list[list[int]] = []
    pairs = np.frombuffer(b"".join(spans or []), np.int64).reshape(-1, 2)
    for start, end in sorted(pairs.tolist()):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return runs


def without(text: bytes, runs: list[list[int]]) -> bytes:
    edges = [0, *[x for run in runs for x in run], len(text)]
    return b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])])


def whole_copies(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``size`` of texts that equal one of a smaller ``doc_id``."""
    codes = docs.where(F.length("text") >= LENGTH).select(
        "doc_id", F.sha2("text", 256).alias("code"), F.length("text").alias("size")
    )
    firsts = codes.groupBy("code").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return codes.join(firsts.where("first <> last"), "code").where("doc_id > first").select("doc_id", "size")


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs``, with ``text`` in bytes, and all its packed ``spans`` in one array.

    Whole copies go entirely; the text they have in common with others is that
    of the first copy, so only the rest is searched.
    """
    copies = saved(whole_copies(docs))
    whole = map_column(
        copies,
        "size",
        "spans binary",
        lambda: lambda sizes: [(np.array([0, size], np.int64).tobytes(),) for size in sizes],
    )
    spans = repeated_spans(bloom.without(docs, copies, "doc_id")).unionByName(whole).groupBy("doc_id").agg(F.collect_list("spans").alias("spans"))
    joined = docs.join(spans, "doc_id", "left")
    return joined.withColumn("marked", F.struct("text", "spans")).drop("text", "spans")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``kept`` bytes, and what was removed.

    ``n_bytes`` is the text's length, ``n_removed`` counts removed bytes and
    ``n_spans`` their runs. Strings are judged on the input, so an earlier copy
    counts even where it is itself removed. Null and empty texts lose nothing;
    rows that repeat an id are one document's and do not remove each other.
    """

    def cut(row: dict) -> tuple[int, int, int, bytes]:
        runs = merged(row["spans"])
        return len(row["text"]), sum(b - a for a, b in runs), len(runs), without(row["text"], runs)

    schema = "n_bytes long, n_removed long, n_spans long, kept binary"
    return map_column(with_spans(text_bytes(docs)), "marked", schema, lambda: lambda rows: [cut(r) for r in rows])


def deduplicate_text(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated text taken out of ``text``, and ``n_chars`` to match.

    A character is removed only when all of its bytes are. All columns and rows
    stay, also repeated ones; null texts stay null, and an empty table stays empty.
    """

    def cut(row: dict) -> tuple[str]:
        text, runs = row["text"], []
        for start, end in merged(row["spans"]):
            while start < end and text[start] & 0xC0 == 0x80:
                start += 1
            while start < end < len(text) and text[end] & 0xC0 == 0x80:
                end -= 1
            runs.append([start, end])
        return (without(text, runs).decode("utf-8", "replace"),)

    def clean(rows: DataFrame) -> DataFrame:
        texts = rows.withColumns(
            {"missing": F.col("text").isNull(), "text": F.coalesce("text", F.lit("")).cast("binary")}
        )
        cleaned = map_column(with_spans(texts), "marked", "text string", lambda: lambda rows: [cut(r) for r in rows])
        return cleaned.withColumn("text", F.when(~F.col("missing"), F.col("text")))

    return with_length(with_other_columns(docs, clean))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once text of earlier documents is removed."""
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
