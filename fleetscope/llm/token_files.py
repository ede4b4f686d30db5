"""A corpus as files of token ids: a byte or two for each id, read back exactly.

The ids that occur most often get the smallest numbers. A number takes one to four
whole bytes, and two bits in separate control bytes say how many, so that a reader
finds the places of all numbers at once by looking the control bytes up in a table.

A corpus folder holds two Parquet tables: ``ids`` (the id behind each number) and
``documents``, whose files follow each other in ascending order of document. Each
row knows how many ids stand before it in its file; the ids before a file are the
sum over the files before, for which readers fetch one narrow column only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.texts import saved, table
from fleetscope.llm.word_tokens import END_ID, id_code, read_tokenizer, sliced, token_ids
from fleetscope.session import run_folder

#: Ids in one file: small corpora are still written by several tasks, large ones in large files.
FEWEST_IDS, MOST_IDS = 1 << 20, 1 << 27

#: For each control byte, the lengths of the four numbers it stands for, lowest bits first.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1
#: For each length, the bits of a number that belong to it.
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Unsigned 32-bit numbers as control bytes and data bytes."""
    numbers = numbers.astype("<u4")
    lengths = 1 + (numbers > 0xFF) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    codes[: len(numbers)] = lengths - 1
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    return control.tobytes(), data.tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack_numbers`` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    held = np.frombuffer(data + b"\0\0\0", np.uint8).astype(np.uint32)
    four = held[starts] | held[starts + 1] << 8 | held[starts + 2] << 16 | held[starts + 3] << 24
    return four & MASKS[lengths]


def count_ids(encoded: DataFrame, code: str) -> DataFrame:
    """How often each ``id`` occurs, as ``n``. Tasks add up their own ids first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in sliced(batches):
            for ids in batch.column(0).to_pylist():
                found = np.bincount(np.frombuffer(ids, f"<{code}"))
                if len(found) > len(totals):
                    found[: len(totals)] += totals
                    totals = found
                else:
                    totals[: len(found)] += found
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["id", "n"])

    parts = encoded.select("ids").mapInArrow(count, "id long, n long")
    return parts.groupBy("id").agg(F.sum("n").alias("n"))


def write_corpus(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Write the token ids of all ``docs`` to the new folder ``path``, in order of ``doc_id``.

    ``tokenizer`` is the JSON text of a tokenizer that drops white space. Each
    document ends with ``end_id``; a null or empty text is that id alone. Repeated
    rows are written once each, documents with one id in an order that depends on
    their ids only. Other columns are not read. An empty table gives an empty corpus.
    """
    spark = docs.sparkSession
    # Ids are kept in two bytes where the vocabulary allows it.
    code = id_code(tokenizer, end_id)
    encoded = saved(token_ids(docs, tokenizer, code, end_id))
    # One row for each id of the vocabulary that occurs, however large the corpus.
    counts = count_ids(encoded, code).toPandas().sort_values(["n", "id"], ascending=[False, True])
    by_rank = counts["id"].to_numpy(np.uint32)
    ids = spark.createDataFrame([(by_rank.astype("<u4").tobytes(),)], "ids binary")
    ids.coalesce(1).write.parquet(f"{path}/ids")
    ranks = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    known = spark.sparkContext.broadcast(ranks)
    total, cores = int(counts["n"].sum()), spark.sparkContext.defaultParallelism
    files = max(math.ceil(total / MOST_IDS), min(4 * cores, math.ceil(total / FEWEST_IDS)), 1)
    keyed = encoded.withColumn("tie", F.xxhash64("ids"))
    ordered = keyed.repartitionByRange(files, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in sliced(batches):
            rows = [np.frombuffer(ids, f"<{code}") for ids in batch.column("ids").to_pylist()]
            counts = np.array([len(ids) for ids in rows])
            packed = [pack_numbers(known.value[ids]) for ids in rows]
            columns = [pa.array(before + np.cumsum(counts) - counts), pa.array(counts)]
            columns += [pa.array(data, pa.binary()) for data in zip(*packed)]
            before += int(counts.sum())
            names = ["doc_id", "file", "start", "n_tokens", "control", "data"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names)

    rows = ordered.select("doc_id", F.spark_partition_id().alias("file"), "ids")
    fields = [T.StructField(n, T.LongType()) for n in ("start", "n_tokens")]
    fields += [T.StructField(n, T.BinaryType()) for n in ("control", "data")]
    rows.mapInArrow(pack, T.StructType([*rows.schema.fields[:2], *fields])).write.parquet(f"{path}/documents")


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a corpus folder: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` are packed as
    little-endian unsigned 32-bit integers.
    """
    by_rank = np.frombuffer(spark.read.parquet(f"{path}/ids").first()["ids"], "<u4")
    known = spark.sparkContext.broadcast(by_rank)
    documents = spark.read.parquet(f"{path}/documents")
    sizes = documents.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    # One row for each file, so a single task can add them up.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    start = (F.col("before") + F.col("start")).alias("start")
    packed = documents.join(F.broadcast(before), "file").select("doc_id", start, "n_tokens", "control", "data")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows = zip(*[batch.column(n).to_pylist() for n in ("control", "data", "n_tokens")])
            ids = pa.array([known.value[unpack_numbers(*row)].tobytes() for row in rows], pa.binary())
            names = ["doc_id", "start", "n_tokens", "ids"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], ids], names)

    fields = [*packed.schema.fields[:3], T.StructField("ids", T.BinaryType())]
    return packed.mapInArrow(unpack, T.StructType(fields))


def token_places(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back, with a checksum of their ids."""
    path = run_folder(spark, "token_files")
    write_corpus(table(spark, folder, "documents"), read_tokenizer(), path)
    return read_corpus(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
