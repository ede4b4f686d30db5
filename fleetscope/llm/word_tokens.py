"""Texts to token ids, for tokenizers that lower-case words and drop white space.

No token reaches across words, so each distinct word of many texts is encoded once.
Ids travel as packed little-endian integers in one binary column.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from fleetscope.llm.byte_tokens import BYTE_TO_CHAR
from fleetscope.llm.texts import text_bytes

END_ID = 1

#: Bytes of text whose parts are encoded together.
CHUNK_BYTES = 4 << 20
#: Encoded words that a task remembers, and the longest word worth remembering.
REMEMBERED, REMEMBERED_LENGTH = 200_000, 64

#: Kinds of the characters below U+0100. Texts with others go to the whole tokenizer.
WHITE, LETTER, NUMBER, SIGN = range(4)
KINDS = np.array(
    [
        WHITE if c in "\t\n\v\f\r \x85\xa0" else {"L": LETTER, "N": NUMBER}.get(category(c)[0], SIGN)
        for c in map(chr, range(256))
    ],
    np.uint8,
)
#: What an apostrophe takes along as a word of its own.
ENDINGS = [b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d"]
SPACES = re.compile(r"[\t-\r ]+")


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON; by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def id_code(tokenizer: str, end_id: int) -> str:
    """The smaller of two integer types, ``H`` and ``I``, that holds all ids."""
    highest = max(end_id, *Tokenizer.from_str(tokenizer).get_vocab().values())
    return "H" if highest < 1 << 16 else "I"


def sliced(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Batches of a few rows each, so that little is held in memory in unpacked form."""
    for batch in batches:
        yield from (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def chunks(texts: list[bytes], size: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """``texts`` in lists of about ``size`` bytes; a longer text is a list of its own."""
    chunk, held = [], 0
    for text in texts:
        if chunk and held + len(text) > size:
            yield chunk
            chunk, held = [], 0
        chunk.append(text)
        held += len(text)
    if chunk:
        yield chunk


def find_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a lower-case Latin-1 text start, and which bytes are no white space."""
    data = np.frombuffer(text, np.uint8)
    kinds = KINDS[data]
    starts = np.ones(len(data), bool)
    starts[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER)
    lone = np.flatnonzero((data[:-1] == ord("'")) & starts[:-1] & (kinds[1:] == LETTER))
    for at in lone.tolist():
        for ending in ENDINGS:
            if text.startswith(ending, at):
                starts[at + 1] = False
                starts[at + len(ending) : at + len(ending) + 1] = True
                break
    return starts, kinds != WHITE


class CorpusEncoder:
    """Encodes many texts at once: each distinct word of a chunk only once."""

    def __init__(self, tokenizer: str, code: str):
        self.code = code
        self.whole = Tokenizer.from_str(tokenizer)
        self.whole.encode_special_tokens = True
        self.model = self.whole.model
        self.known: dict[bytes, bytes] = {}

    def packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def word(self, word: bytes) -> bytes:
        """The ids of a word in Latin-1."""
        ids = self.known.get(word)
        if ids is None:
            text = word.decode("latin-1")
            if not (text.isascii() and text.isprintable()):
                text = text.encode().decode("latin-1").translate(BYTE_TO_CHAR)
            ids = self.packed([token.id for token in self.model.tokenize(text)])
            if len(word) <= REMEMBERED_LENGTH:
                self.known[word] = ids
        return ids

    def narrow(self, texts: list[bytes]) -> list[bytes]:
        """The ids of lower-case texts in Latin-1."""
        text = b"\n".join(texts)
        starts, visible = find_words(text)
        first, kept = np.flatnonzero(starts & visible), np.frombuffer(text, np.uint8)[visible]
        offsets = np.append(np.flatnonzero(starts[visible]), len(kept))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(kept)]
        words = pa.Array.from_buffers(pa.large_binary(), len(first), buffers).dictionary_encode()
        distinct = [self.word(x) for x in words.dictionary.to_pylist()]
        joined = pa.array(distinct, pa.large_binary()).take(words.indices)
        _, places, data = joined.buffers()
        if not len(first):
            return [b""] * len(texts)
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        ends = np.frombuffer(places, np.int64)[np.searchsorted(first, [0, *text_ends])]
        data = memoryview(data)
        return [bytes(data[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def wide(self, text: str) -> bytes:
        """The ids of a text with characters from U+0100 on. No token reaches across white space."""
        parts = [p for p in SPACES.split(text) if p]
        ids = {p: self.packed(self.whole.encode(p, add_special_tokens=False).ids) for p in set(parts)}
        return b"".join([ids[p] for p in parts])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian integers of the type ``code``."""
        encoded: list[bytes] = []
        for chunk in chunks(texts):
            known, narrow = {}, []
            for i, data in enumerate(chunk):
                text = data.decode("utf-8", "replace")
                try:
                    narrow.append((i, text.lower().encode("latin-1")))
                except UnicodeEncodeError:
                    known[i] = self.wide(text)
            if narrow:
                known.update(zip([i for i, _ in narrow], self.narrow([t for _, t in narrow])))
            encoded += [known[i] for i in range(len(chunk))]
            if len(self.known) > REMEMBERED:
                self.known.clear()
        return encoded


_encoders: dict[int, CorpusEncoder] = {}


def token_ids(docs: DataFrame, tokenizer: str, code: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id`` and ``ids``: the text's token ids and ``end_id``, packed as integers of type ``code``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = struct.pack(f"<{code}", end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash((shared.value, code))
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = CorpusEncoder(shared.value, code)
        for batch in sliced(batches, 1_000):
            ids = [x + end for x in _encoders[key].encode(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    texts = text_bytes(docs)
    fields = [texts.schema["doc_id"], T.StructField("ids", T.BinaryType())]
    return texts.mapInArrow(encode, T.StructType(fields))
