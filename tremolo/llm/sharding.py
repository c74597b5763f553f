"""Sharding by extendible hashing: shards split by one more hash bit until each fits its limit.

The directory begins with one shard that holds every hash. A shard over the byte limit splits by
the next bit of the hash, and only it does, so small shards stay whole. Sizes come from a
histogram over the leading hash bits, refined for the crowded prefixes alone, so the directory is
found from tables about as long as the number of shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremolo.llm.common import read_documents, stored

LIMIT = 8 << 20
#: Hash bits that one refinement of the histogram adds.
STEP = 8
BITS = 56


def _prefix(bits: F.Column | int) -> F.Column:
    """The leading ``bits`` of the 56-bit hash."""
    return F.floor(F.col("hash") / F.pow(F.lit(2.0), F.lit(BITS) - bits)).cast("long")


def shard_documents(docs: DataFrame, limit: int = LIMIT) -> DataFrame:
    """The shard of every document: doc_id, n_bytes, shard, depth, shard_bytes and shard_docs.

    ``shard`` is the string of hash bits that its documents share, ``depth`` their number (an empty
    string and 0 for the only shard of a small table). The hash covers doc_id and text, so a frequent
    source, text or doc_id spreads over all shards. Every shard holds at most ``limit`` bytes of text,
    except one of repeated rows (same doc_id and text) or of a single larger document; those cannot be
    split. A null text has no bytes; a null doc_id hashes like any other value.
    """
    hashed = F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), F.col("text").cast("string")), 64 - BITS)
    sized = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("n_bytes"),
        hashed.alias("hash"),
    ), "sized_documents")
    directory, crowded, depth = None, None, 0
    while depth < BITS:
        cells = sized if crowded is None else sized.join(crowded, _prefix(depth) == F.col("crowded"), "left_semi")
        cells = cells.groupBy(_prefix(depth + STEP).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_docs")
        )
        # Every cell counts for each of its prefixes; the shortest one within the limit is its shard.
        levels = cells.withColumn("depth", F.explode(F.lit(list(range(depth, depth + STEP + 1))))).groupBy(
            "depth", F.floor(F.col("cell") / F.pow(F.lit(2.0), F.lit(depth + STEP) - F.col("depth"))).cast("long").alias("prefix")
        ).agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_docs").alias("shard_docs"))
        levels = stored(levels, "shard_levels")
        fits = (F.col("shard_bytes") <= limit) | (F.col("shard_docs") == 1)
        over = levels.where(~fits).select((F.col("depth") + 1).alias("under"), F.col("prefix").alias("parent"))
        # A prefix is a shard if it fits and the one above it does not.
        found = levels.where(fits).join(
            over, (F.col("depth") == F.col("under")) & (F.floor(F.col("prefix") / 2) == F.col("parent")), "left"
        ).where((F.col("depth") == 0) | F.col("under").isNotNull()).drop("under", "parent")
        directory = found if directory is None else directory.union(found)
        depth += STEP
        crowded = levels.where(~fits & (F.col("depth") == depth)).select(F.col("prefix").alias("crowded"))
        if not crowded.limit(1).count():
            break
    else:
        directory = directory.union(levels.where(~fits & (F.col("depth") == BITS)))
    directory = stored(directory, "shard_directory")
    depths = [r["depth"] for r in directory.select("depth").distinct().collect()]
    # A document has one prefix for each depth in use; exactly one of them is in the directory.
    keyed = sized.withColumn("at", F.explode(F.lit(sorted(depths) or [0])))
    return keyed.withColumn("own", _prefix(F.col("at"))).join(
        directory, (F.col("at") == F.col("depth")) & (F.col("own") == F.col("prefix"))
    ).select(
        "doc_id", "n_bytes",
        F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')")).alias("shard"),
        "depth", "shard_bytes", "shard_docs",
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shards of at most 8 MB of text for all documents."""
    return shard_documents(read_documents(spark, root))
