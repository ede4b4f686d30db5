"""Blocked Bloom filters as arrays, for looking up millions of made keys in a task.

Keys are known by 64-bit codes that callers compute, so that the codes of edited
words or joined phrases can be had without writing them out. A key sets four bits
in one block of 64 bits; with four keys to a block about one in two hundred other
keys passes by mistake.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 4
#: Codes are sums of characters times powers of this number, modulo 2**64.
BASE = 0x9E3779B97F4A7C15

#: Codes and lengths of the keys in a column.
Coder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def mixed(codes: np.ndarray) -> np.ndarray:
    """Codes with every bit depending on all characters."""
    codes = (codes ^ codes >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ codes >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return codes ^ codes >> np.uint64(31)


@dataclass
class Filters:
    """Blocked Bloom filters, one for each length of keys, or for a part of a length's keys.

    All blocks lie in ``blocks``, 64 bits each; ``first`` and ``size`` say where those
    of each of the ascending ``lengths`` are.
    """

    lengths: np.ndarray
    part: np.ndarray
    parts: np.ndarray
    first: np.ndarray
    size: np.ndarray
    blocks: np.ndarray | None = None

    @staticmethod
    def planned(counts: dict[int, int], max_keys: int) -> list[Filters]:
        """Empty filters for so many keys of each length, in passes of at most ``max_keys`` keys."""
        shards = []
        for length, n in sorted(counts.items()):
            parts = -(-n // max_keys)
            shards += [(length, part, parts, -(-n // parts)) for part in range(parts)]
        passes: list[list[tuple]] = []
        held = 0
        for shard in shards:
            if not passes or held + shard[3] > max_keys or passes[-1][-1][0] == shard[0]:
                passes.append([])
                held = 0
            passes[-1].append(shard)
            held += shard[3]
        planned = []
        for group in passes:
            lengths, part, parts, keys = np.array(group, np.uint64).T
            size = keys // np.uint64(KEYS_PER_BLOCK) + np.uint64(1)
            planned.append(Filters(lengths, part, parts, np.cumsum(size) - size, size))
        return planned

    def places(self, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which keys belong to these filters, with the block and bits of each."""
        lengths = lengths.astype(np.uint64)
        at = np.minimum(np.searchsorted(self.lengths, lengths), len(self.lengths) - 1)
        codes = mixed(codes)
        ours = (self.lengths[at] == lengths) & (codes % self.parts[at] == self.part[at])
        # The upper half of the code picks a block of the length's, 24 lower bits pick four bits.
        block = self.first[at] + ((codes >> np.uint64(32)) * self.size[at] >> np.uint64(32))
        bits = np.zeros(codes.shape, np.uint64)
        for shift in range(4, 28, 6):
            bits |= np.uint64(1) << (codes >> np.uint64(shift) & np.uint64(63))
        return ours, block, bits

    def filled(self, keys: DataFrame, code: Coder) -> Filters:
        """These filters with the keys of a table's only column in them, as ``code`` gives them."""

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ours, block, bits = self.places(*code(batch.column(0)))
                columns = [pa.array(x[ours].view(np.int64)) for x in (block, bits)]
                yield pa.RecordBatch.from_arrays(columns, ["block", "bits"])

        set_bits = keys.mapInArrow(place, "block long, bits long")
        made = set_bits.groupBy("block").agg(F.bit_or("bits").alias("bits")).toPandas()
        blocks = np.zeros(int(self.size.sum()), np.uint64)
        blocks[made["block"].to_numpy(np.int64)] = made["bits"].to_numpy(np.int64).view(np.uint64)
        return Filters(self.lengths, self.part, self.parts, self.first, self.size, blocks)

    def may_have(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        ours, block, bits = self.places(codes, lengths)
        return ours & (self.blocks[np.where(ours, block, 0)] & bits == bits)
