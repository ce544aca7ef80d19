"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: Column, parts: int) -> Column:
    """A stable split of documents into ``parts`` folds by a checksum of their id."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def fitted(documents: DataFrame, labels: DataFrame, label: str, most: int, fit: Callable[[list[str], list[int]], bytes]) -> bytes | None:
    """Fit a model on at most ``most`` labelled documents, in one task that reads their whole texts.

    Rows of fold 0 of 5 are held out. The sample is the same in every run: the ids with the
    smallest hashes. Returns None if no document has a label.
    """
    sample = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (id_remainder(F.col("doc_id"), 5) != 0))
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted({(r["doc_id"], r["text"] or "", r["label"]) for b in batches for r in b.to_pylist()})
        if rows:
            yield pa.RecordBatch.from_pydict({"model": pa.array([fit([r[1] for r in rows], [r[2] for r in rows])], pa.binary())})

    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").repartition(1).mapInArrow(run, "model binary").collect()
    return bytes(rows[0].model) if rows else None
