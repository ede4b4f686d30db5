"""Shared steps of the text operators: reading texts and mapping them in batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import work_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Two columns, ``doc_id`` and ``text`` as UTF-8 bytes; a null text is empty."""
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))


def map_column(
    df: DataFrame, column: str, schema: str, prepare: Callable[[], Callable[[list], list]]
) -> DataFrame:
    """Replace ``column`` by the fields of ``schema``, batch by batch, in Python.

    ``prepare`` runs once in each task and returns the function applied to a
    batch's values; it gives one tuple of the schema's fields for each value.
    The other columns pass through untouched.
    """
    rest = [c for c in df.columns if c != column]
    ordered = df.select(*rest, column)
    fields = df.select(*rest).schema
    added = df.sparkSession.createDataFrame([], schema).schema
    arrow = {
        "long": pa.int64(), "integer": pa.int32(), "double": pa.float64(),
        "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary(),
    }

    def arrow_type(kind):
        if kind.typeName() == "array":
            return pa.list_(arrow_type(kind.elementType))
        if kind.typeName() == "struct":
            return pa.struct([(f.name, arrow_type(f.dataType)) for f in kind.fields])
        return arrow[kind.typeName()]

    types = [(f.name, arrow_type(f.dataType)) for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            if batch.num_rows:
                rows = function(batch.column(len(rest)).to_pylist())
                made = [pa.array(v, t) for v, (_, t) in zip(zip(*rows), types)]
                names = [*rest, *(n for n, _ in types)]
                yield pa.RecordBatch.from_arrays(batch.columns[: len(rest)] + made, names)

    for field in added:
        fields = fields.add(field)
    return ordered.mapInArrow(run, fields)


def with_other_columns(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change`` applied to ``doc_id`` and ``text``, with the other columns kept beside them.

    They pass through in one struct, so that no name of theirs can clash with a
    column that ``change`` adds.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    fields = [F.col(f"`{c}`") for c in others] or [F.lit(True).alias("none")]
    changed = change(docs.select("doc_id", "text", F.struct(*fields).alias("others")))
    kept = {c: F.col(f"others.`{c}`").alias(c) for c in others}
    return changed.select(*[kept.get(c, F.col(c)) for c in docs.columns])


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is one, brought up to date."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    Later jobs start from the written rows, also after an executor is lost.
    """
    work_root(df.sparkSession)
    return df.checkpoint()
