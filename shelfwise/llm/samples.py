"""Bounded samples of labelled documents, for fitting classifiers.

Only model fitting reads a sample; scoring always covers every document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """crc32 of the id, written as text, modulo `folds`; null for a null id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int, longest: int) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels (0 or 1) of at most `limit` documents of each class, on the driver.

    Documents are taken in the order of a hash of their ids, so the sample does not
    depend on partitioning.  Null labels and texts, and texts of more than `longest`
    characters, are left out of the sample, which bounds its memory.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).alias("label")))
    size = docs.select("doc_id", F.length("text").alias("size")).where(F.col("size") <= longest)
    rows = size.join(known, "doc_id").withColumn("place", F.xxhash64("doc_id"))
    parts = []
    for k in (0, 1):
        ids = rows.where(F.col("label") == k).orderBy("place", "size").limit(limit).select("doc_id", "label").distinct()
        own = docs.select("doc_id", "text").where(F.length("text") <= longest).join(F.broadcast(ids), "doc_id")  # `limit` ids
        parts.append(own.orderBy(F.xxhash64("doc_id"), "text").limit(limit).select("text", "label").toArrow())
    table = pa.concat_tables(parts)
    texts = table.column("text").combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    return texts, table.column("label").to_numpy().astype(np.int64)
