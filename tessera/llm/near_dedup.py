"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles. Each set gets 128 minimum hashes. Bands of full minima give the
candidates; of each minimum only the low four bits are kept, packed into eight 64-bit words. Counting equal
groups in two packed signatures, corrected for chance collisions, estimates the similarity of a candidate pair,
and pairs well below the threshold are dropped without reading their texts. The rest is confirmed on full sets.

Groups of similar documents can be huge, so pairs within a band bucket are not listed outright. First every
bucket compares its members with one pivot, and confirmed links merge them into components. This repeats with
other pivots for as long as it links many more. What can still be linked are members outside a bucket's largest
component. They are compared with the whole bucket in blocks of bounded size, by the same estimate, then by one
from 2,048 minima, and then on full sets. Each link joins two components of its block, so a block has fewer links
than members, however many of its pairs are similar. No link is lost to a cap.

Documents are known by a print of their set, not by their id, so that rows may share ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators.graph import connected_components
from . import words
from .text import read_table

MINIMA, FINE_MINIMA, BITS = 128, 2048, 4
#: Most pairs at the threshold that may share no band.
MISSED = 1e-6
#: Estimates this many standard deviations below the threshold are safe to drop.
SLACK = 6
#: Pivots are tried again while they link at least this share of the compared pairs.
PIVOT_YIELD = 0.5
#: Texts and signatures of one bucket that meet in a block, on either side.
BLOCK_BYTES, SIGNATURE_BYTES = 24 << 20, 2 << 10
#: Text on either side of a cell in which pairs are confirmed. Sets take about as much memory as their texts.
CELL_BYTES = 32 << 20
_SEEDS = words.mix(np.arange(1, FINE_MINIMA + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The set of each text: hashes of its distinct shingles, sorted. A shorter text is one shingle."""
    hashes, starts = words.word_hashes(texts, fold_case=True)
    for first, last in zip(starts[:-1], starts[1:]):
        n = last - first
        yield np.unique(words.sequence_hashes(hashes[first:last], min(size, n))) if n else np.zeros(0, np.uint64)


def _minima(shingles: np.ndarray, count: int = MINIMA) -> np.ndarray:
    out = np.full(count, ~np.uint64(0))
    for first in range(0, len(shingles), 1024):
        part = shingles[first:first + 1024]
        np.minimum(out, (part[None, :] * _SEEDS[:count, None]).min(axis=1), out=out)
    return out


def _pack(minima: np.ndarray) -> bytes:
    low = words.mix(minima) & np.uint64((1 << BITS) - 1)
    shifts = np.arange(0, 64, BITS, dtype=np.uint64)
    return np.bitwise_or.reduce(low.reshape(-1, len(shifts)) << shifts, axis=1).tobytes()


def band_rows(percent: int) -> int:
    """The most minima per band with which pairs at the threshold are missed with a probability below ``MISSED``."""
    return max((rows for rows in range(2, MINIMA + 1) if (1 - (percent / 100) ** rows) ** (MINIMA // rows) < MISSED), default=1)


def _band_keys(minima: np.ndarray, size: int) -> np.ndarray:
    bands = MINIMA // size
    rows = minima[:bands * size].reshape(bands, size)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(size):
        key = words.mix(key + rows[:, k])
    return key.view(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures, one per row, from the number of equal 4-bit groups."""
    differ = a ^ b
    differ |= differ >> np.uint64(1)
    differ |= differ >> np.uint64(2)
    equal = 1 - np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=1) / (differ.shape[1] * 64 // BITS)
    chance = 2.0 ** -BITS
    return (equal - chance) / (1 - chance)


def _signatures(shingle_size: int, band_size: int):
    def run(batches):
        for batch in batches:
            sizes, prints, packed, bands = [], [], [], []
            for s in shingle_sets(batch.column(3), shingle_size):
                sizes.append(len(s))
                with np.errstate(over="ignore"):
                    prints.append(np.array([words.mix(s).sum(dtype=np.uint64), words.mix(~s).sum(dtype=np.uint64)]).tobytes())
                minima = _minima(s)
                packed.append(_pack(minima))
                bands.append(_band_keys(minima, band_size))
            flat = pa.array(np.concatenate(bands) if bands else np.zeros(0, np.int64))
            offsets = pa.array(np.arange(len(bands) + 1, dtype=np.int32) * (MINIMA // band_size))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(packed, pa.binary()),
                 pa.ListArray.from_arrays(offsets, flat)], ["id", "text_key", "size", "n_shingles", "set_print", "packed", "bands"])
    return run


def _fine_signatures(shingle_size: int, band_size: int):
    def run(batches):
        for batch in batches:
            minima = [_minima(s, FINE_MINIMA) for s in shingle_sets(batch.column(1), shingle_size)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([_pack(m) for m in minima], pa.binary()),
                                              pa.array([_band_keys(m, band_size).tobytes() for m in minima], pa.binary())], ["id", "text", "fine", "bands"])
    return run


def _cutoff(percent: int, minima: int = MINIMA) -> float:
    threshold = percent / 100
    return threshold - SLACK * (threshold * (1 - threshold) / minima) ** 0.5


def _words_of(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.uint64).reshape(len(packed), -1)


def _likely(cutoff: float):
    def run(batches):
        for batch in batches:
            keep = estimated_similarity(_words_of(batch.column(3)), _words_of(batch.column(4))) >= cutoff
            yield batch.select(["near", "a", "b"]).filter(pa.array(keep))
    return run


def _shared_shingles(codes: np.ndarray, begins: np.ndarray, flags: np.ndarray, a: int, others: np.ndarray) -> np.ndarray:
    """Number of shingles that set ``a`` has in common with each of the others; ``flags`` has a place per shingle."""
    own, sizes = codes[begins[a]:begins[a + 1]], np.diff(begins)[others]
    flags[own] = 1
    found = np.add.reduceat(flags[codes[words.spread(begins[others], sizes)]], np.cumsum(sizes) - sizes, dtype=np.int64)
    flags[own] = 0
    return found


def _links_in_blocks(percent: int, shingle_size: int):
    """Compare the two sides of each block; the rows arrive sorted by ``spot``.

    Similar documents meet in many buckets. A pair is looked at only in that of the first band they share.
    """
    cutoff, fine_cutoff = _cutoff(percent), _cutoff(percent, FINE_MINIMA)

    def links(block: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        outside, key = block.column("outside").to_numpy(zero_copy_only=False), block.column("key").to_numpy()
        label = block.column("component").dictionary_encode().indices.to_numpy().copy()
        fine, bands = _words_of(block.column("fine")), _words_of(block.column("bands")).view(np.int64)
        packed = fine[:, :MINIMA * BITS // 64]  # the fine signature begins with the coarse one
        codes = None
        for a in np.flatnonzero(outside):
            others = np.flatnonzero(label != label[a])
            near = others[estimated_similarity(packed[a][None], packed[others]) >= cutoff]
            near = near[bands[a][(bands[near] == bands[a]).argmax(axis=1)] == key[a]]
            near = near[estimated_similarity(fine[a][None], fine[near]) >= fine_cutoff]
            if not len(near):
                continue
            if codes is None:
                sets = list(shingle_sets(block.column("text"), shingle_size))
                begins = np.cumsum([0, *map(len, sets)])
                codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
                flags = np.zeros(codes.max() + 1, np.uint8)
            both = _shared_shingles(codes, begins, flags, a, near)
            size = np.diff(begins)
            near = near[100 * both >= percent * (size[a] + size[near] - both)]
            joined, first = np.unique(label[near], return_index=True)
            yield from ((a, b) for b in near[first])
            label[np.isin(label, joined)] = label[a]

    def compare(table):
        spots, out = table.column("spot").to_numpy(), []
        cuts = np.flatnonzero(np.diff(spots)) + 1
        for first, last in zip(np.r_[0, cuts], np.r_[cuts, len(spots)]):
            out += [(first + a, first + b) for a, b in links(table.slice(first, last - first))]
        a, b = (pa.array([pair[k] for pair in out], pa.int64()) for k in range(2))
        return pa.RecordBatch.from_arrays([table.column("id").take(a), table.column("id").take(b)], ["a", "b"])

    def run(batches):
        held = None
        for batch in batches:
            held = batch if held is None else pa.concat_batches([held, batch])
            spots = held.column("spot").to_numpy()
            done = int(np.searchsorted(spots, spots[-1])) if len(spots) else 0  # the last block may go on
            if done:
                yield compare(held.slice(0, done))
                held = held.slice(done)
        if held is not None and len(held):
            yield compare(held)
    return run


def _confirmed(percent: int, shingle_size: int):
    """Check pairs on full sets. In each cell the texts (rows without ``b``) come before the pairs."""
    def run(batches):
        cell, sets = None, {}
        for batch in batches:
            cells, firsts, seconds = (batch.column(k).to_pylist() for k in range(3))
            keep = []
            for c, a, b, s in zip(cells, firsts, seconds, shingle_sets(batch.column(3), shingle_size)):
                if c != cell:
                    cell, sets = c, {}
                if b is None:
                    sets[a] = s
                    keep.append(False)
                else:
                    both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                    keep.append(100 * both >= percent * (len(sets[a]) + len(sets[b]) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _with_texts(likely: DataFrame, texts: DataFrame) -> DataFrame:
    """Deal the pairs to cells that hold each of their texts once.

    Pairs whose second document lies in the same component (``near``) share most of their texts, so they meet in
    one cell. If their texts are many, both sides are split and each pair of parts is a cell.
    """
    sides = likely.select("near", F.explode(F.array(*(F.struct(F.lit(s).alias("side"), F.col(s).alias("id")) for s in "ab"))).alias("s"))
    sides = sides.select("near", "s.side", "s.id").distinct().join(texts, "id")
    sides = session.materialize(sides)
    parts = sides.groupBy("near").agg(*(
        F.ceil((F.coalesce(F.sum(F.when(F.col("side") == s, F.octet_length("text"))), F.lit(0)) + 1) / CELL_BYTES).cast("int").alias(f"n{s}")
        for s in "ab"))

    def part(side, id_col):
        return F.pmod(F.xxhash64(id_col), F.col(f"n{side}")).cast("int")

    def cell(i, j):
        return F.xxhash64("near", i, j).alias("cell")

    sides = sides.join(parts, "near")
    kind = likely.schema["a"].dataType
    rows = [likely.join(parts, "near").select(cell(part("a", "a"), part("b", "b")), "a", "b", F.lit(None).cast("string").alias("text"))]
    for side, other in ("ab", "ba"):
        spread = sides.filter(F.col("side") == side).withColumn("other", F.explode(F.sequence(F.lit(0), F.col(f"n{other}") - 1)))
        own = part(side, "id")
        spot = cell(own, F.col("other")) if side == "a" else cell(F.col("other"), own)
        rows.append(spread.select(spot, F.col("id").alias("a"), F.lit(None).cast(kind).alias("b"), "text"))
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).repartition("cell").sortWithinPartitions("cell", F.col("b").asc_nulls_first())


def _pivot_pairs(placed: DataFrame, turn: int) -> DataFrame:
    order: Column = F.col("id") if turn == 0 else F.xxhash64("id", F.lit(turn))
    pivots = placed.groupBy("key").agg(F.min(F.struct(order.alias("o"), "id", "component", "packed")).alias("p"),
                                       F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo <> hi")
    return placed.join(pivots, "key").filter("component <> p.component").select(
        F.col("p.component").alias("near"), F.col("id").alias("a"), F.col("p.id").alias("b"), F.col("packed").alias("pa"), F.col("p.packed").alias("pb"))


def _blocks(placed: DataFrame, texts: DataFrame, band_size: int, shingle_size: int) -> DataFrame:
    """Every member outside its bucket's largest component, dealt to blocks with all members of the bucket."""
    per = placed.groupBy("key", "component").agg(F.sum(F.col("size") + SIGNATURE_BYTES).alias("n"))
    large = per.groupBy("key").agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("all")).filter("most.n < all")
    rows = session.materialize(placed.select("key", "id", "component").join(large, "key"))
    signed = texts.join(rows.select("id").distinct(), "id").select("id", "text").mapInArrow(
        _fine_signatures(shingle_size, band_size), "id binary, text string, fine binary, bands binary")
    rows = rows.join(session.materialize(signed), "id")
    outside, inside = F.ceil((F.col("all") - F.col("most.n")) / BLOCK_BYTES).cast("int"), F.ceil(F.col("all") / BLOCK_BYTES).cast("int")

    def deal(rows, is_outside, own, other):
        mine, theirs = F.pmod(F.xxhash64("id"), own).cast("int"), F.explode(F.sequence(F.lit(0), other - 1))
        dealt = rows.select("*", mine.alias("i"), theirs.alias("j"))
        pair = ("i", "j") if is_outside else ("j", "i")
        return dealt.select(F.xxhash64("key", *pair).alias("spot"), F.lit(is_outside).alias("outside"), "key", "id", "component", "fine", "bands", "text")

    # in a bucket of one block, members outside the largest component are there already
    again = (F.col("component") == F.col("most.component")) | (outside > 1) | (inside > 1)
    dealt = deal(rows.filter("component <> most.component"), True, outside, inside).unionByName(deal(rows.filter(again), False, inside, outside))
    return dealt.repartition("spot").sortWithinPartitions("spot")


def _merge(components: DataFrame, links: DataFrame) -> DataFrame:
    """Join the components that the links connect; only these take part in the labelling."""
    label = {s: components.withColumnsRenamed({"id": s, "component": f"c{s}"}) for s in "ab"}
    edges = session.materialize(links.join(label["a"], "a").join(label["b"], "b").selectExpr("ca as src", "cb as dst").distinct())
    if edges.isEmpty():
        return components
    linked = connected_components(edges.select(F.explode(F.array("src", "dst")).alias("id")), edges)
    linked = linked.select(F.col("component").alias("new"), F.col("id").alias("component"))
    return session.materialize(components.join(linked, "component", "left").select("id", F.coalesce("new", "component").alias("component")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85,
                    shingle_size: int = 5) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent`` of their shingle sets.

    Words are split at ASCII white space, with A-Z lower-cased. A text with fewer than ``shingle_size`` words is
    one shingle; one without words, or NULL, has an empty set and is linked with nothing.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id reachable), ``kept``
    (whether that is the row's own id) and ``text_key`` (xxhash64 of the text). Rows that share an id each go by
    their own text. Rows without an id are kept and take no part in links. Other columns are ignored, and an
    empty table gives an empty result.
    """
    session.ship_package(docs.sparkSession)
    text = F.col(text_col)
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), F.coalesce(F.octet_length(text), F.lit(0)).alias("size"), text.alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    band_size = band_rows(percent)
    sets = session.materialize(source.mapInArrow(
        _signatures(shingle_size, band_size),
        f"id {kind}, text_key bigint, size int, n_shingles bigint, set_print binary, packed binary, bands array<bigint>"))

    # equal sets are one node, for which the text with the smallest id stands
    row = ["id", "text_key"]
    firsts = session.materialize(sets.filter("n_shingles > 0 and id is not null").groupBy("set_print").agg(F.min(F.struct(*row)).alias("first"))
                                 .select("set_print", "first.*"))
    nodes = sets.join(firsts, ["set_print", *row]).dropDuplicates(["set_print"]).select(F.col("set_print").alias("id"), "size", "packed", "bands")
    spots = nodes.select("id", F.explode("bands").alias("key"))
    shared = spots.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    buckets = session.materialize(spots.join(shared, "key").join(nodes.drop("bands"), "id"))
    members = session.materialize(buckets.select("id").distinct())
    wanted = firsts.join(members.withColumnRenamed("id", "set_print"), "set_print")
    texts = session.materialize(source.join(wanted, row).select(F.col("set_print").alias("id"), "text"))

    cutoff = _cutoff(percent)
    components = members.select("id", F.col("id").alias("component"))
    turn, linking = 0, True
    while linking:
        placed = session.materialize(buckets.join(components, "id"))
        likely = session.materialize(_pivot_pairs(placed, turn).mapInArrow(_likely(cutoff), "near binary, a binary, b binary").distinct())
        links = session.materialize(_with_texts(likely, texts).mapInArrow(_confirmed(percent, shingle_size), "a binary, b binary"))
        components = _merge(components, links)
        turn, linking = turn + 1, links.count() > PIVOT_YIELD * likely.count()
    blocks = _blocks(session.materialize(buckets.join(components, "id")), texts, band_size, shingle_size)
    components = _merge(components, session.materialize(blocks.mapInArrow(_links_in_blocks(percent, shingle_size), "a binary, b binary")))

    named = firsts.join(components.withColumnRenamed("id", "set_print"), "set_print", "left").withColumn("component", F.coalesce("component", "set_print"))
    named = session.materialize(named.select("set_print", "component", "id"))
    named = named.select("set_print", "component").join(named.groupBy("component").agg(F.min("id").alias("component_id")), "component").drop("component")
    out = sets.select("id", "text_key", "n_shingles", F.when(F.col("id").isNotNull() & (F.col("n_shingles") > 0), F.col("set_print")).alias("set_print"))
    out = out.join(named, "set_print", "left").select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"), "text_key")
    return out.select(id_col, "n_shingles", "component_id", F.col(id_col).eqNullSafe(F.col("component_id")).alias("kept"), "text_key")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
