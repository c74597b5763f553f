"""Shared pieces of the corpus operators: reading documents, storing steps, per-text functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremolo.session import scratch_path, ship_package

#: Text bytes that a Python worker looks at together; longer single texts are taken alone.
CHUNK_BYTES = 2 << 20

_ARROW = {
    "int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()),
}


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def arrow_batch(names: list[str], kinds: list[str], columns: Iterable) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[k]) for c, k in zip(columns, kinds)], names)


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``size`` bytes of text, whole rows only.

    Arrow keeps freed memory for itself, also in a worker that waits for its next task, so it is
    given back after every batch.
    """
    for batch in batches:
        ends = np.cumsum(text_lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop
        del batch
        pa.default_memory_pool().release_unused()


def text_lengths(column: pa.Array) -> np.ndarray:
    return pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all values end to end, and where each value begins (one more than values)."""
    offsets = np.concatenate([[0], np.cumsum(text_lengths(column))]).astype(np.int64)
    data = np.frombuffer(b"".join(x for x in column.cast(pa.binary()).to_pylist() if x), np.uint8)
    return data, offsets


def per_text(docs: DataFrame, function: Callable[[str], tuple], columns: dict[str, str]) -> DataFrame:
    """``doc_id`` and ``function(text)`` for every row; a null text counts as empty.

    Only ``doc_id`` and ``text`` are read, so further columns of any name do no harm. Rows are
    worked on one at a time where they lie, without a shuffle.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    names, kinds = ["doc_id", *columns], ["long", *columns.values()]

    def run(batches):
        for part in chunks(batches):
            found = [function(t or "") for t in part.column(1).to_pylist()]
            yield arrow_batch(names, kinds, [part.column(0).to_pylist(), *(zip(*found) if found else [[]] * len(columns))])

    return rows.mapInArrow(run, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


def tiles(pairs: DataFrame, entries: DataFrame, rows: int) -> DataFrame:
    """For every ``a`` of ``pairs`` (a, b), its own entry, then those of its ``b``, in sorted runs.

    ``entries`` has an ``id`` and further columns. The result has a, tile, role (0: the entry of a),
    id and those columns, partitioned and sorted by a, tile and role. An ``a`` with more than
    ``rows`` partners has them spread over several tiles, each with its own copy of the entry of a.
    """
    columns = [c for c in entries.columns if c != "id"]
    counted = pairs.groupBy("a").count().select(F.col("a").alias("centre"), F.ceil(F.col("count") / rows).alias("tiles"))
    placed = pairs.join(counted, F.col("a") == F.col("centre")).select(
        "a", "b", F.pmod(F.xxhash64("b"), "tiles").alias("tile")
    )
    partners = placed.join(entries, F.col("b") == F.col("id")).select("a", "tile", F.lit(1).alias("role"), "id", *columns)
    centres = placed.select("a", "tile").distinct().join(entries, F.col("a") == F.col("id")).select(
        "a", "tile", F.lit(0).alias("role"), "id", *columns
    )
    return centres.union(partners).repartition("a", "tile").sortWithinPartitions("a", "tile", "role")
