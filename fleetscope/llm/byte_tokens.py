"""Byte-level BPE: texts to token ids and back, by a file of ranked byte strings.

The model of the ``tokenizers`` library works on characters, so each byte is
first mapped to a printable one. Texts are cut where no token can reach across,
each distinct part is encoded once in a task, and ids travel as little-endian
unsigned 32-bit integers in one binary column.
"""

from __future__ import annotations

import base64
import os
import re
import struct

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.models import BPE

from fleetscope.llm.texts import map_column, table, text_bytes

PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: A space between two visible characters: a token may start there, none crosses it.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Parts remembered by a task before it starts afresh.
REMEMBERED = 500_000

#: The character that stands for each byte: itself where printable, else from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
HIDDEN = [b for b in range(256) if b not in PRINTABLE]
BYTE_TO_CHAR = {b: chr(b) for b in PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(HIDDEN)}


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings of a rank file, with their ids."""
    with open(path, "rb") as file:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}


def merge_of(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts whose merge makes ``token``: what earlier merges leave of it."""
    parts, limit = [bytes([b]) for b in token], ranks[token]
    while len(parts) > 2:
        pairs = [ranks.get(a + b, limit) for a, b in zip(parts, parts[1:])]
        best = min(pairs)
        if best >= limit:
            raise ValueError(f"no merges lead to the token {token!r}")
        i = pairs.index(best)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def build_model(ranks: dict[bytes, int]) -> BPE:
    """A BPE model over mapped characters that merges in the order of ``ranks``."""

    def chars(token: bytes) -> str:
        return token.decode("latin-1").translate(BYTE_TO_CHAR)

    longer = sorted((t for t in ranks if len(t) > 1), key=ranks.get)
    merges = [tuple(map(chars, merge_of(t, ranks))) for t in longer]
    return BPE({chars(t): i for t, i in ranks.items()}, merges, cache_capacity=0)


class Encoder:
    """Encodes texts with a memory of the parts seen before."""

    def __init__(self, ranks: dict[bytes, int]):
        self.model = build_model(ranks)
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}

    def part(self, text: str) -> bytes:
        ids = [
            token.id
            for piece in PATTERN.findall(text)
            for token in self.model.tokenize(
                piece.encode().decode("latin-1").translate(BYTE_TO_CHAR)
            )
        ]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as packed integers."""
        words = text.split()
        # One character of white space between any two words, and none at the ends.
        plain = len(text) - len("".join(words)) == len(words) - 1
        head, *rest = text.split(" ") if plain else CUT.split(text)
        if len(self.first) + len(self.later) > REMEMBERED:
            self.first.clear()
            self.later.clear()
        if head not in self.first:
            self.first[head] = self.part(head)
        known = self.later
        try:
            ids = [known[x] for x in rest]
        except KeyError:
            for x in set(rest).difference(known):
                known[x] = self.part(" " + x)
            ids = [known[x] for x in rest]
        return b"".join([self.first[head], *ids])


_encoders: dict[int, Encoder] = {}


def encode(
    docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id`` and ``ids``, its packed token ids.

    Whole texts are encoded, special tokens are not recognised. Null and empty
    texts have no ids. Repeated rows are each encoded; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def prepare():
        key = hash(frozenset(shared.value.items()))
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = Encoder(shared.value)
        encoder = _encoders[key]
        return lambda texts: [(encoder.encode(text.decode("utf-8", "replace")),) for text in texts]

    return map_column(text_bytes(docs, id_col, text_col), "text", "ids binary", prepare)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with its ``ids`` turned back into ``data``, the text's bytes.

    A token may hold part of a character; bytes are joined before anything
    reads them as text, so such characters come back whole. Null ids give no bytes.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def prepare():
        tokens = {i: t for t, i in shared.value.items()}
        return lambda rows: [
            (b"".join([tokens[i] for i in np.frombuffer(ids or b"", "<u4").tolist()]),) for ids in rows
        ]

    return map_column(encoded, "ids", "data binary", prepare)


def char_offsets(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``starts``: for each token, the character it starts in.

    A token that starts inside a character has that character's position.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def prepare():
        tokens = {i: t for t, i in shared.value.items()}

        def starts(packed: bytes | None) -> list[int]:
            parts = [tokens[i] for i in np.frombuffer(packed or b"", "<u4").tolist()]
            data = np.frombuffer(b"".join(parts), np.uint8)
            char_of = np.cumsum((data & 0xC0) != 0x80) - 1
            return char_of[np.cumsum([0, *map(len, parts)])[:-1]].tolist() if parts else []

        return lambda rows: [(ids, starts(ids)) for ids in rows]

    return map_column(encoded, "ids", "ids binary, starts array<int>", prepare)


def document_tokens(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, with digests of both.

    ``ranks_path`` defaults to ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = read_ranks(path)
    encoded = encode(table(spark, folder, "documents"), ranks).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        "ids",
    )
    return decode(encoded, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("data", 256).alias("decoded_sha256")
    )
