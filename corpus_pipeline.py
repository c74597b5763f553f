"""The training corpus: quality rules, line deduplication, near copies, source mix, packing.

Each stage takes the documents that the stage before kept and returns documents with the same
columns; the last returns packed token sequences. Every row is a document of its own, also without a
doc_id or with one that other rows have: the first stage numbers the rows, and all stages decide by
that number.
"""

from __future__ import annotations

import os
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremolo.llm import jaccard, line_dedup, mixing, packing, quality
from tremolo.llm.common import read_documents, stored


#: Helper columns, named so that no corpus has them: the number of a row, unique and ascending with
#: doc_id, the doc_id while that number stands in its place, and counts of the line stage.
ROW, OWN_ID = "__pipeline_row", "__pipeline_doc_id"
LINE_COUNTS = ("__pipeline_lines", "__pipeline_removed", "__pipeline_chars")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ROW, if they have none: places by doc_id (null last), then by text, from 0."""
    if ROW in docs.columns:
        return docs
    ordered = stored(
        docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text")).withColumn(ROW, F.monotonically_increasing_id()),
        "numbered_documents",
    )
    # Spark's number is that of the partition, then 33 bits within it.
    part = F.shiftright(ROW, 33)
    sizes = sorted(tuple(r) for r in ordered.groupBy(part.alias("part")).count().collect())
    starts = docs.sparkSession.createDataFrame(
        [(p, end - n) for (p, n), end in zip(sizes, accumulate(n for _, n in sizes))], "__part long, __start long"
    )
    return ordered.join(F.broadcast(starts), part == F.col("__part")).withColumn(
        ROW, F.col("__start") + F.col(ROW).bitwiseAND((1 << 33) - 1)
    ).select(*docs.columns, ROW)


def _by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with ROW as their doc_id, and their own set aside."""
    return docs.withColumnsRenamed({"doc_id": OWN_ID, ROW: "doc_id"})


def _by_id(docs: DataFrame) -> DataFrame:
    return docs.withColumnsRenamed({"doc_id": ROW, OWN_ID: "doc_id"})


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    docs = numbered(docs)
    kept = quality.judge_quality(_by_row(docs)).where("kept").select(F.col("doc_id").alias("__kept"))
    return docs.join(kept, F.col(ROW) == F.col("__kept"), "left_semi")


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those with nothing left go."""
    docs = numbered(docs)
    cleaned = _by_id(line_dedup.delete_repeated_lines(_by_row(docs), LINE_COUNTS))
    untouched = F.col(LINE_COUNTS[1]) == 0
    cleaned = cleaned.where(untouched | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(untouched, F.col("n_chars")).otherwise(length))
    return cleaned.select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    docs = numbered(docs)
    groups = jaccard.similar_documents(_by_row(docs))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__kept"))
    return docs.join(kept, F.col(ROW) == F.col("__kept"), "left_semi")


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    docs = numbered(docs)
    return _by_id(mixing.apply_mix(_by_row(docs), mixing.mix_sources(_by_row(docs)))).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences packed from the documents."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near copies", near_copies),
    ("source mix", source_weights),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each stored before the next begins."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
