"""Token files hold every id of every document, in order."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetscope.llm import token_files, word_tokens
from fleetscope.llm.word_tokens import read_tokenizer


def expected_ids(text: str | None, end_id: int) -> list[int]:
    whole = Tokenizer.from_str(read_tokenizer())
    whole.encode_special_tokens = True
    return [*whole.encode(text or "", add_special_tokens=False).ids, end_id]


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=60))
def test_numbers_come_back(numbers):
    control, data = token_files.pack_numbers(np.array(numbers, np.uint32))
    assert token_files.unpack_numbers(control, data, len(numbers)).tolist() == numbers
    assert len(control) == -(-len(numbers) // 4)
    assert len(data) == sum(max(1, -(-n.bit_length() // 8)) for n in numbers)


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_files_hold_all_ids_in_order(spark, odd_docs, tmp_path, monkeypatch, end_id):
    monkeypatch.setattr(token_files, "FEWEST_IDS", 5_000)
    # Made-up texts with control characters, and one that repeats another's id.
    more = [(300, "a\x1cb \x1d\x1e c\x1f É\xa0ü½\x7f it's Ωmega a–b, e\u0301", "", ""), (-5, "is first", "", ""), (3, "a second text", "", "")]
    docs = odd_docs.unionByName(spark.createDataFrame(more, odd_docs.schema))
    token_files.write_corpus(docs, read_tokenizer(), str(tmp_path / "corpus"), end_id)
    rows = token_files.read_corpus(spark, str(tmp_path / "corpus")).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == sorted(r["doc_id"] for r in docs.collect())
    found, at = [], 0
    for row in rows:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["start"], row["n_tokens"]) == (at, len(ids))
        at += len(ids)
        found.append((row["doc_id"], ids))
    assert sorted(found) == sorted((r["doc_id"], expected_ids(r["text"], end_id)) for r in docs.collect())
    assert spark.read.parquet(str(tmp_path / "corpus/documents")).select("file").distinct().count() > 1


def test_an_empty_corpus(spark, no_docs, tmp_path):
    token_files.write_corpus(no_docs, read_tokenizer(), str(tmp_path / "none"))
    assert token_files.read_corpus(spark, str(tmp_path / "none")).collect() == []


def test_short_chunks_give_the_same_ids(monkeypatch):
    texts = [b"one two", b"", b"three, four", b"x" * 50]
    encoder = word_tokens.CorpusEncoder(read_tokenizer(), "I")
    whole = encoder.encode(texts)
    monkeypatch.setattr(word_tokens, "REMEMBERED", 0)
    assert [encoder.encode([t])[0] for t in texts] == whole
    assert [list(c) for c in word_tokens.chunks(texts, 10)] == [[texts[0], b""], [texts[2]], [texts[3]]]
