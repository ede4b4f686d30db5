"""Groups of near-duplicate texts: an exact join on the Jaccard similarity.

A text is its set of shingles, runs of a few words, and one less the Jaccard
similarity is a metric. The join runs in four steps, none of which loses a link:

1. Equal sets are one set from here on.
2. A set can only have a partner if nearly all of its shingles occur elsewhere.
   Counting that on a fixed part of the hash range leaves few candidates, and
   counting all shingles of those leaves fewer still.
3. Candidates that share a shingle among their first ones fall to a common
   pivot. By the triangle inequality, two linked sets are about equally far from
   it, so a pivot's region is cut into rings and each set is copied to the next.
   Smaller regions are split by a part of the shingles instead, which tells most
   sets without a link apart before whole sets are moved.
4. Within a ring or region sets are compared in full, again by pivots and distances.

Links then join into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import bloom
from fleetscope.llm.components import components
from fleetscope.llm.texts import map_column, saved, table, text_bytes, with_other_columns

#: Words in a shingle, unless a caller gives another number.
WORDS = 3
#: Two sets are linked from this similarity on, in percent, unless a caller gives another.
PERCENT = 90
#: Shingles with codes below this part of the range are counted in step 2.
COUNTED = 1 << 62
#: Sets compared in one task: larger rings are compared in pairs of parts.
PART = 2_000
#: The ratio of the largest to the smallest size in a band of sizes.
BAND = 1.6


def shingles(data: bytes, n_words: int) -> np.ndarray:
    """The sorted codes of a text's distinct shingles of ``n_words`` words."""
    words = data.lower().split()
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(codes) > n_words:
        n = len(codes) - n_words + 1
        parts = [codes[i : n + i] for i in range(n_words)]
    else:
        parts = [codes[i : i + 1] for i in range(len(codes))]
    mixed = np.full(len(parts[0]) if parts else 0, len(parts), np.uint64)
    for part in parts:
        mixed = (mixed ^ part) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])] if len(mixed) else mixed


def set_code(codes: np.ndarray) -> int | None:
    """One code for a set of shingles, null for an empty set."""
    return xxhash.xxh3_64_intdigest(codes.tobytes()) - (1 << 63) if len(codes) else None


def describe(data: bytes, n_words: int) -> tuple[int, int | None, bytes]:
    """Size and code of a text's set, and the shingles to count, 32 bits each."""
    codes = shingles(data, n_words)
    counted = codes[: np.searchsorted(codes, np.uint64(COUNTED))]
    return len(codes), set_code(codes), (counted >> np.uint64(30)).astype(np.uint32).tobytes()


def describe_in_full(data: bytes, n_words: int) -> tuple[int | None, np.ndarray, bytes]:
    """Code of a text's set, its shingles' codes, and all of them in 32 bits each."""
    codes = shingles(data, n_words)
    return set_code(codes), codes.view(np.int64), (codes >> np.uint64(32)).astype(np.uint32).tobytes()


def shared_shingles(sets: DataFrame, n_buckets: int) -> DataFrame:
    """``code`` and ``n_shared``: how many counted shingles a set has in common.

    Shingles are dealt out by their code, packed for the way. One found twice in
    a batch is settled there and sent on once, so a very common one never
    gathers its holders.
    """

    def settle(tokens: np.ndarray, owners: np.ndarray):
        """Tokens in order, their owners, and which are held by several; owner 0 stands for many."""
        order = np.argsort(tokens, kind="stable")
        tokens, owners = tokens[order], owners[order]
        first = np.append(True, tokens[1:] != tokens[:-1]) if len(tokens) else np.zeros(0, bool)
        group = np.cumsum(first) - 1
        leader = owners[first][group] if len(tokens) else owners
        several = np.bincount(group, weights=(owners != leader) | (owners == 0)) > 0
        return tokens, owners, first, several[group] if len(tokens) else first

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x, np.uint32) for x in batch.column(1).to_pylist()]
            owners = np.repeat(batch.column(0).to_numpy(), [len(x) for x in found])
            if not len(owners):
                continue
            tokens, owners, first, several = settle(np.concatenate(found), owners)
            done, counts = np.unique(owners[several], return_counts=True)
            keep = ~several | first
            tokens, owners = tokens[keep], np.where(several, 0, owners)[keep]
            buckets = (tokens.astype(np.uint64) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)
            cuts = np.searchsorted(buckets, np.arange(n_buckets + 1))
            rows = [(tokens[a:b].tobytes(), owners[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
            settled = [(done[i::n_buckets].tobytes(), counts[i::n_buckets].tobytes()) for i in range(n_buckets)]
            columns = [range(n_buckets), *zip(*rows), *zip(*settled)]
            names = ["bucket", "tokens", "owners", "done", "counts"]
            types = [pa.int32(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def by_owner(owners: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """Counts packed into one row for each part of the owners."""
        part = owners % n_buckets
        order = np.argsort(part, kind="stable")
        owners, counts = owners[order], counts[order].astype(np.int64)
        cuts = np.searchsorted(part[order], np.arange(n_buckets + 1))
        rows = [(owners[a:b].tobytes(), counts[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
        columns = [pa.array(range(n_buckets), pa.int32()), *(pa.array(c, pa.binary()) for c in zip(*rows))]
        return pa.RecordBatch.from_arrays(columns, ["part", "owners", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for batch in batches:
            owners += [np.frombuffer(x, np.int64) for x in batch.column(1).to_pylist()]
            counts += [np.frombuffer(x, np.int64) for x in batch.column(2).to_pylist()]
        codes, places = np.unique(np.concatenate(owners), return_inverse=True)
        total = np.bincount(places, weights=np.concatenate(counts), minlength=len(codes)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(total)], ["code", "n_shared"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, owners = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for batch in batches:
            tokens += [np.frombuffer(x, np.uint32) for x in batch.column(1).to_pylist()]
            owners += [np.frombuffer(x, np.int64) for x in batch.column(2).to_pylist()]
            done, counts = (
                np.concatenate([np.frombuffer(x, np.int64) for x in batch.column(c).to_pylist()]) for c in (3, 4)
            )
            yield by_owner(done, counts)
        _, owners, _, several = settle(np.concatenate(tokens), np.concatenate(owners))
        done, counts = np.unique(owners[several & (owners != 0)], return_counts=True)
        yield by_owner(done, counts)

    schema = "bucket int, tokens binary, owners binary, done binary, counts binary"
    dealt = sets.select("code", "counted").mapInArrow(deal, schema).repartition(n_buckets, "bucket")
    counted = dealt.mapInArrow(count, "part int, owners binary, counts binary")
    return counted.repartition(n_buckets, "part").mapInArrow(add, "code long, n_shared long")


def arrays(lists: pa.ChunkedArray) -> list[np.ndarray]:
    """The numbers of each row's list, without a Python object for each number."""
    found = []
    for chunk in lists.chunks:
        ends = np.cumsum(pc.list_value_length(chunk).to_numpy())
        found += np.split(chunk.flatten().to_numpy(), ends)[:-1]
    return found


class Region:
    """Sets whose linked groups are found by distances to one pivot after another."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        codes = np.concatenate(sets)
        _, self.tokens = np.unique(codes, return_inverse=True)
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.append(0, np.cumsum(self.sizes))
        self.mark = np.zeros(self.tokens.max() + 1, np.int64)
        self.group = np.arange(len(sets))

    def common(self, pivot: int) -> np.ndarray:
        """How many shingles each set has in common with the pivot's."""
        own = self.tokens[self.starts[pivot] : self.starts[pivot + 1]]
        self.mark[own] = 1
        shared = np.add.reduceat(self.mark[self.tokens], self.starts[:-1])
        self.mark[own] = 0
        return shared

    def link(self) -> np.ndarray:
        """For each set the first one of its group, all links being followed."""
        near: list[np.ndarray] = []
        for pivot in range(len(self.group)):
            if (self.group == self.group[0]).all():
                break
            rest = self.group != self.group[pivot]
            for distance in near:
                rest &= np.abs(distance - distance[pivot]) <= 1 - self.percent / 100 + 1e-9
            if not rest.any():
                continue
            common = self.common(pivot)
            union = self.sizes + self.sizes[pivot] - common
            linked = np.unique(self.group[100 * common >= self.percent * union])
            self.group[np.isin(self.group, linked)] = linked[0]
            if len(near) < 8:
                near.append(1 - common / union)
        return self.group


class PartialRegion(Region):
    """Sets of which a part is known: those in the same hash range."""

    def __init__(self, parts: list[np.ndarray], whole_sizes: np.ndarray, percent: int):
        # A mark that all have, so that no part is empty.
        super().__init__([np.append(part, -1) for part in parts], percent)
        self.least = self.sizes - whole_sizes * (100 - percent) // 100

    def link(self) -> np.ndarray:
        """For each set the first one of its group: sets of two groups are not linked."""
        for pivot in range(len(self.group)):
            if (self.group == self.group[0]).all():
                break
            common = self.common(pivot)
            linked = np.unique(self.group[common >= np.maximum(self.least, self.least[pivot])])
            linked = np.union1d(linked, self.group[pivot])
            self.group[np.isin(self.group, linked)] = linked[0]
        return self.group


def split_regions(regions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``regions`` split into those that a quarter of the shingles cannot tell apart.

    Of the shingles in any range, a set lacks no more of a linked one's than it
    may lack in all. The smallest id of each new region is its pivot; sets that
    stay alone are left out.
    """

    def split(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        region = PartialRegion(arrays(group["part"]), group["size"].to_numpy(), percent)
        _, place, members = np.unique(region.link(), return_inverse=True, return_counts=True)
        pivots = np.full(len(members), np.iinfo(np.int64).max)
        np.minimum.at(pivots, place, ids)
        kept = members[place] > 1
        return pa.table([ids[kept], pivots[place][kept], group["band"].to_numpy()[kept]], names=["id", "pivot", "band"])

    part = F.expr(f"transform(filter(codes, c -> c between 0 and {COUNTED - 1}), c -> int(shiftright(c, 31)))")
    parts = sets.select("id", F.size("codes").alias("size"), part.alias("part"))
    rows = regions.join(parts, "id").select("pivot", "band", "id", "size", "part")
    return rows.groupBy("pivot", "band").applyInArrow(split, "id long, pivot long, band long").distinct()


def compare(regions: DataFrame, sets: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links within each group of ``regions``, from every set to its group's first."""

    def link(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        first = ids[Region(arrays(group["codes"]), percent).link()]
        linked = first != ids
        return pa.table([first[linked], ids[linked]], names=["a", "b"])

    rows = regions.join(sets, "id").select(*keys, "id", "codes")
    return rows.groupBy(*keys).applyInArrow(link, "a long, b long")


def link_candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join all sets of a group; ``sets`` has ``id`` and ``codes``.

    Two linked sets share one of their first shingles, as many as each may lack of
    the other's and one more, and are of similar size. Sizes fall into bands, and a
    set is also in the bands above its own that a linked one can be in. A region has the sets of one band that
    share a first shingle with its pivot, the smallest id that has it there.
    """
    spare, size = 100 - percent, F.size("codes")
    band, upper = (F.floor(F.log(n) / F.log(F.lit(BAND)) + 1e-9) for n in (size, size * 100 / percent))
    first = F.expr(f"slice(codes, 1, int(size(codes) * {spare} div 100) + 1)")
    prefixes = sets.withColumn("band", F.explode(F.sequence(band, upper))).select(
        "id", "band", F.explode(first).alias("token")
    )
    pivots = prefixes.groupBy("token", "band").agg(F.min("id").alias("pivot"), F.max("id").alias("last"))
    shared = prefixes.join(pivots.where("pivot <> last"), ["token", "band"])
    region = ["pivot", "band"]
    small, large = by_size(saved(shared.select("id", *region).distinct()))
    small, large = by_size(saved(split_regions(small, sets, percent).unionByName(large).distinct()))
    links = compare(small, sets, region, percent)
    if large.isEmpty():
        return links
    return links.unionByName(link_large(large, sets, percent))


def by_size(regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The regions whose sets one task can compare, and the larger ones."""
    region = ["pivot", "band"]
    sizes = regions.groupBy(region).agg(F.count("*").alias("n"))
    return tuple(regions.join(sizes.where(size), region).drop("n") for size in (f"n <= {PART}", f"n > {PART}"))


def link_large(regions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within regions too large for one task, by rings around their pivots."""
    spare = max(1, 100 - percent)
    pivot_sets = sets.select(F.col("id").alias("pivot"), F.col("codes").alias("pivot_codes"))
    common = F.size(F.array_intersect("codes", "pivot_codes"))
    distance = 1 - common / (F.size("codes") + F.size("pivot_codes") - common)
    ring = F.floor(distance * 100 / spare - 1e-9)
    region = ["pivot", "band"]
    rings = regions.join(sets, "id").join(pivot_sets, "pivot").select(*region, "id", ring.alias("own"))
    windows = saved(rings.select(*region, "id", F.explode(F.array("own", F.col("own") + 1)).alias("ring")))
    parts = windows.groupBy(*region, "ring").agg(F.ceil(F.count("*") / PART).alias("parts"))
    pairs = (
        windows.join(parts, [*region, "ring"])
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
        .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    )
    return compare(pairs, sets, [*region, "ring", "low", "high"], percent)


def similar_groups(docs: DataFrame, n_words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when the similarity of their sets of shingles of
    ``n_words`` words is ``percent`` or more, and ``component_id`` is the smallest
    ``doc_id`` that links lead to. Texts of fewer words are one shingle. Null and empty texts, and texts without
    words, have none and stay alone. Other columns are not read.
    """
    texts = text_bytes(docs)
    schema = "n_shingles long, code long, counted binary"
    sets = saved(map_column(texts, "text", schema, lambda: lambda rows: [describe(t, n_words) for t in rows]))
    n_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filled = sets.where("code is not null")
    firsts = saved(filled.groupBy("code").agg(F.min("doc_id").alias("id"), F.count("*").alias("n")))
    copies = filled.join(firsts.where("n > 1"), "code").where("doc_id <> id").select("doc_id")
    distinct = bloom.without(filled, saved(copies), "doc_id").select(
        "code", F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "counted"
    )
    shared = shared_shingles(distinct, n_buckets)
    counted = distinct.withColumn("counted", F.length("counted") / 4).join(shared, "code", "left")
    spare = f"size * {100 - percent} div 100"
    likely = counted.where(f"counted - coalesce(n_shared, 0) <= {spare}").select(F.col("id").alias("doc_id"))
    in_full = map_column(
        bloom.may_match(texts, likely, "doc_id"),
        "text",
        "code long, codes array<long>, counted binary",
        lambda: lambda rows: [describe_in_full(t, n_words) for t in rows],
    )
    candidates = saved(in_full.where("code is not null").withColumnRenamed("doc_id", "id"))
    sizes = candidates.select("id", "code", F.size("codes").alias("size"))
    partners = sizes.join(shared_shingles(candidates, n_buckets), "code").where(f"size - n_shared <= {spare}")
    candidates = saved(bloom.may_match(candidates.select("id", "codes"), partners.select("id"), "id"))
    roots = components(link_candidates(candidates, percent))
    known = (
        firsts.join(roots, firsts["id"] == roots["node"], "left")
        .where("n > 1 or root is not null")
        .select("code", F.coalesce("root", "id").alias("root"))
    )
    return sets.join(known, "code", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, n_words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of near duplicates.

    All columns stay, and so does every row whose id is kept. An empty table stays empty.
    """
    others = saved(similar_groups(docs, n_words, percent).where("component_id <> doc_id").select("doc_id"))
    return with_other_columns(docs, lambda rows: bloom.without(rows, others, "doc_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_groups(table(spark, folder, "documents"))
