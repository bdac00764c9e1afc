"""Exact duplicates found through an extendible-hash index of the distinct texts.

The index is built and read with plain DataFrame operations:

1. Hashes are counted per directory slot. The directory starts with one bucket and doubles for as long as a
   bucket holds more hashes than its capacity; only overfull buckets are split. A bucket is a contiguous range
   of hashes.
2. Every text goes to the bucket that the directory names. There, texts with the same hash form a chain, in
   which whole texts are compared byte by byte. Copies are folded within each task before they are moved, so a
   text with very many copies travels as a few entries.
3. The chains are stored bucket by bucket in the shared checkpoint folder, each bucket by one owner task.

Every document then finds its entry by bucket, hash and digest. A text with very many copies is still a single
entry, so the lookup is a join whose crowded side Spark can split freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from .text import lower_ascii, read_table

#: Deepest directory: 2**16 slots, which bounds both the counters on the Spark driver and the broadcast.
MAX_DEPTH = 16


def split_buckets(slot_sizes: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[tuple[int, int]]:
    """Assign directory slots (the leading ``max_depth`` hash bits) to buckets: ``[(slot, bucket)]``.

    A bucket is named by its first slot. It is halved while it holds more than ``capacity`` entries, so
    neighbouring buckets can have different depths; a single slot is never split further.
    """
    out, todo = [], [(0, 1 << max_depth)]
    slots = sorted(slot_sizes)
    while todo:
        first, width = todo.pop()
        held = [s for s in slots if first <= s < first + width] if width < 1 << max_depth else slots
        if width > 1 and sum(slot_sizes[s] for s in held) > capacity:
            todo += [(first, width // 2), (first + width // 2, width // 2)]
        else:
            out += [(s, first) for s in held]
    return out


def build_directory(hashed: DataFrame, bucket_capacity: int) -> DataFrame:
    """The bucket of every slot that occurs among ``_slot`` and ``_hash``; at most ``2 ** MAX_DEPTH`` rows."""
    sizes = hashed.groupBy("_slot").agg(F.count_distinct("_hash").alias("held")).collect()
    buckets = split_buckets({r["_slot"]: r["held"] for r in sizes}, bucket_capacity)
    return hashed.sparkSession.createDataFrame(buckets, "_slot int, _bucket int")


def build_index(texts: DataFrame) -> DataFrame:
    """Chains of distinct texts, from rows of ``_bucket``, ``_hash``, ``_text`` and ``_id``, stored by bucket.

    One row is one entry of a chain: its text's digest, the largest id and the number of rows behind it.
    """
    chains = texts.groupBy("_bucket", "_hash", "_text").agg(F.max("_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = chains.select("_bucket", "_hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size")
    return session.materialize(entries.repartition("_bucket").sortWithinPartitions("_bucket", "_hash"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_capacity: int = 1_000_000, hash_bits: int = 64) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z; the largest id of a group stays.

    Returns one row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    NULL text counts as empty text. Rows that share an id are copies like any others, and stay or go
    together. Rows without an id form groups too; a group without any id keeps all its rows. Other columns
    are ignored. An empty table gives an empty result.

    ``hash_bits`` narrows the hash, which only makes collision chains longer.
    """
    norm = lower_ascii(F.coalesce(F.col(text_col), F.lit("")))
    texts = docs.select(F.col(id_col).alias("_id"), norm.alias("_text"))
    texts = texts.withColumn("_hash", F.shiftleft(F.xxhash64("_text"), 64 - hash_bits))
    texts = texts.withColumn("_slot", F.shiftrightunsigned("_hash", 64 - MAX_DEPTH).cast("int"))

    directory = build_directory(texts.select("_slot", "_hash"), bucket_capacity)
    placed = texts.join(F.broadcast(directory), "_slot")
    lookups = placed.select("_id", "_bucket", "_hash", F.sha2("_text", 256).alias("text_sha256"))
    return lookups.join(build_index(placed), ["_bucket", "_hash", "text_sha256"]).select(
        F.col("_id").alias(id_col), "keep_id", "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicate groups of the ``documents`` table."""
    return exact_duplicates(read_table(spark, folder, "documents"))
