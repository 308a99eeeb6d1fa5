"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

Two fixed permutations give every signature coordinate: the first scatters the shingles
over a ring, the second ranks the places of the ring, and coordinate k is the lowest rank
among the document's places when the ranking is shifted by k (Li and Li, C-MinHash, 2022).
Bands of coordinates propose documents to compare; links are decided on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.components import components
from tallyho.llm.scratch import Scratch
from tallyho.llm.words import Texts, mix, text_blocks, window_hash, words_of

RING = 1 << 20
BANDS, ROWS = 32, 4  # a pair at similarity 0.75 shares no band once in 190,000 cases
TILE = 512
_ring: list[np.ndarray] = []


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """Places of shingles, and for each place the ranks under all shifts."""
    if not _ring:
        rng = np.random.default_rng(5)
        scatter, rank = rng.permutation(RING).astype(np.int32), rng.permutation(RING).astype(np.int32)
        width = BANDS * ROWS
        shifted = np.lib.stride_tricks.sliding_window_view(np.concatenate([rank, rank[:width - 1]]), width)
        _ring.extend([scatter, shifted])
    return _ring[0], _ring[1]


def signature(shingles: np.ndarray) -> np.ndarray:
    """BANDS * ROWS coordinates of a set of 64-bit shingles."""
    scatter, shifted = _permutations()
    places = scatter[(shingles & np.uint64(RING - 1)).astype(np.int64)]
    best = np.full(BANDS * ROWS, RING, np.int32)
    for i in range(0, len(places), 4096):
        np.minimum(best, shifted[places[i:i + 4096]].min(axis=0), out=best)
    return best


def _band_keys(best: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in best.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + row)
    return keys.view(np.int64)


def shingle_sets(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each row: ``width`` words, or all words of a shorter
    text as one shingle, or none."""
    words = words_of(texts)
    shingles = window_hash(words.hash, width)
    for start, end in zip(words.splits[:-1], words.splits[1:], strict=True):
        n = end - start
        yield np.unique(shingles[start:end - width + 1]) if n >= width \
            else window_hash(words.hash[start:end], n) if n else shingles[:0]


def _fingerprint(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that depend on the set only."""
    if not len(shingles):
        return 0, 0
    return (int(mix(shingles).sum(dtype=np.uint64).astype(np.int64)),
            int(np.bitwise_xor.reduce(mix(shingles + np.uint64(77))).astype(np.int64)))


def _describe(width: int):
    def rows(batches):
        for batch in batches:
            sizes, prints, bands = [], [], []
            for texts in text_blocks(batch.column(1)):
                for shingles in shingle_sets(texts, width):
                    sizes.append(len(shingles))
                    prints.append(_fingerprint(shingles))
                    bands.append(_band_keys(signature(shingles)) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array([p[0] for p in prints], pa.int64()),
                pa.array([p[1] for p in prints], pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "print_a", "print_b", "bands"])
    return rows


def _full_sets(width: int):
    def rows(batches):
        for batch in batches:
            keep, sets = [], []
            prints = batch.column(2).to_numpy()
            for texts in text_blocks(batch.column(1)):
                for i, shingles in enumerate(shingle_sets(texts, width), texts.first):
                    if _fingerprint(shingles)[0] == prints[i]:
                        keep.append(i)
                        sets.append(shingles.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(keep, pa.int64())), pa.array(sets, pa.list_(pa.int64()))],
                ["node", "shingles"])
    return rows


def links_within(sets: list[np.ndarray], group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of positions whose sets reach ``percent`` similarity, as far as they are needed
    to join the groups of ``group`` (an array of labels) that some pair joins."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.unique(column, return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        part = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - low)), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        both += part @ part.T
    alike = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    label = np.unique(group, return_inverse=True)[1]
    found = []
    for i, j in zip(*np.nonzero(np.triu(alike, 1)), strict=True):
        if label[i] != label[j]:
            found.append((int(i), int(j)))
            label[label == label[j]] = label[i]
    return found


def _compare_tile(percent: int):
    def rows(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        sets = [np.asarray(s.values) for s in table["shingles"]]
        links = links_within(sets, table["component"].to_numpy(), percent)
        return pa.table({"a": pa.array([nodes[i] for i, _ in links], pa.int64()),
                         "b": pa.array([nodes[j] for _, j in links], pa.int64())})
    return rows


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents that are linked, directly or over others, by similar shingle sets.

    Two documents are linked if 100 * |A and B| >= percent * |A or B| over their sets of
    ``width``-word shingles, A-Z read as a-z. A shorter text is one shingle; a text without
    words, or null, has an empty set and is linked with nothing. Returns one row per input
    row: doc_id, n_shingles, component_id (the smallest doc_id of the group) and kept
    (doc_id = component_id). Repeated ids and rows are separate rows with one answer each;
    a null id never names a group that has another id. An empty table gives an empty result.

    Documents with equal sets are one node from the start, so copies cost nothing later.
    Within a band's bucket each node is compared with the bucket's first node; buckets that
    still hold several groups are then compared in tiles of bounded size, which return only
    the links that join groups. No pairs of a bucket are written out.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .withColumn("text_hash", F.xxhash64("text"))
    described = scratch.store(source.mapInArrow(
        _describe(width), "doc_id long, text_hash long, n_shingles long, print_a long, print_b long, bands array<long>")
        .withColumn("row_id", F.monotonically_increasing_id()))
    prints = ["n_shingles", "print_a", "print_b"]
    # nodes: one per distinct set, with its smallest id and the text that this id has
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")
    nodes = scratch.store(described.where("n_shingles > 0").groupBy(*prints).agg(
        F.min("row_id").alias("node"), F.min(place).alias("place"), F.min_by("bands", "row_id").alias("bands"))
        .select("*", "place.doc_id", "place.text_hash").drop("place"))
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    hubs = members.groupBy("bucket").agg(F.min("node").alias("hub"), F.count("*").alias("size")).where("size > 1")
    members = scratch.store(members.join(hubs, "bucket"))

    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi") \
        .select("node", F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "print_a")
    # copies of a text without ids can't be told apart, so one stands for all
    texts = source.where("doc_id is not null").union(source.where("doc_id is null").dropDuplicates(["text_hash"]))
    sets = scratch.store(texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
                         .select("node", "text", "print_a")
                         .mapInArrow(_full_sets(width), "node long, shingles array<long>"))

    pairs = members.where("node <> hub").select("hub", "node").distinct()
    common = F.size(F.array_intersect("shingles", "hub_shingles"))
    links = scratch.store(
        pairs.join(sets, "node")
        .join(sets.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles")), "hub")
        .where(100 * common >= percent * (F.size("shingles") + F.size("hub_shingles") - common))
        .select(F.col("hub").alias("a"), F.col("node").alias("b")))
    groups = components(links, scratch)

    # buckets that still hold several groups; those with equal members count once
    grouped = members.join(groups, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    open_buckets = grouped.where("size > 2").groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("who")) \
        .where("low < high").groupBy("n", "who").agg(F.min("bucket").alias("bucket"))
    # members are dealt into blocks; a tile holds two blocks, or one if there is only one
    half = TILE // 2
    blocks = F.ceil(F.col("n") / half)
    dealt = grouped.select("bucket", "node", "component").join(open_buckets, "bucket") \
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks)) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))) \
        .where((F.col("block") != F.col("other")) | (F.col("n") <= half)) \
        .select("node", "component", "bucket", F.least("block", "other").alias("x"),
                F.greatest("block", "other").alias("y"))
    more = dealt.join(sets, "node").groupBy("bucket", "x", "y") \
        .applyInArrow(_compare_tile(percent), "a long, b long")
    all_links = scratch.store(links.union(more).union(groups.select("node", "component")))
    joined = components(all_links, scratch)

    # the smallest id of each group, for every row
    named = nodes.select("node", *prints, "doc_id").join(joined, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    answer = named.join(smallest, "component").select(*prints, "component_id")
    out = scratch.store(described.drop("bands", "text_hash").join(answer, prints, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
    scratch.drop(described, nodes, members, sets, links, all_links)
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
