"""Pack tokenized documents into sequences of one length.

Lengths are counted first. Non-negative least squares decides how often to repeat each
combination of lengths that fills a sequence exactly; what rounding leaves over is packed
greedily (after Krell et al., "Efficient Sequence Packing without Cross-contamination").
"""

from __future__ import annotations

import os
from bisect import bisect_right
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.scratch import Scratch
from tallyho.llm.words import Texts, text_blocks, words_of

TOKENIZER = "word_bpe_49k.json"
WELL_FILLED = 0.995
_RANK_BITS = 48


class WordEncoder:
    """Token ids of texts for a tokenizer that never joins characters across white space.

    Each distinct word is encoded once and remembered, up to ``most`` words at a time.
    """

    def __init__(self, path: str | None, end_id: int, most: int = 1_000_000) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_file(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
        self.end_id, self.most = end_id, most
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int64)
        # slot 0 holds the end mark
        self.starts, self.ids = np.array([0, 1]), np.array([self.end_id], np.uint32)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text followed by the end mark, and where each text's ids begin."""
        words = words_of(texts, fold_case=False)
        keys, first, where = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.keys) > self.most:
            self.clear()
        place = np.searchsorted(self.keys, keys)
        known = place < len(self.keys)
        known[known] = self.keys[place[known]] == keys[known]
        new = np.flatnonzero(~known)
        for i in range(0, len(new), 20_000):
            at = first[new[i:i + 20_000]]
            strings = [texts.data[s:e].tobytes().decode() for s, e in zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)]
            found = [c.ids for c in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([len(f) for f in found]))
            self.ids = np.append(self.ids, np.array([t for f in found for t in f], np.uint32))
        # both stay sorted by key
        self.keys = np.insert(self.keys, place[new], keys[new])
        self.slots = np.insert(self.slots, place[new], np.arange(len(self.starts) - 1 - len(new), len(self.starts) - 1))
        slot = np.insert(self.slots[np.searchsorted(self.keys, keys)][where], words.splits[1:], 0)
        size = self.starts[slot + 1] - self.starts[slot]
        place = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.starts[slot] - place[:-1], size) + np.arange(place[-1])]
        return ids, place[words.splits + np.arange(len(words.splits))]


@lru_cache(maxsize=1)
def _encoder(path: str | None, end_id: int) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so each knows the words of those before."""
    return WordEncoder(path, end_id)


def _cut(window: int, end_id: int, path: str | None):
    def rows(batches):
        encoder = _encoder(path, end_id)
        task = TaskContext.get().partitionId()
        seen = np.zeros(window + 1, np.int64)
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                ids, begin = encoder.encode(texts)
                tokens = np.diff(begin)
                pieces = -(-tokens // window)
                row = np.repeat(np.arange(len(texts)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                length = np.minimum(tokens[row] - start, window)
                # number the pieces of each length within this task
                order = np.argsort(length, kind="stable")
                ordered = length[order]
                rank = np.empty(len(row), np.int64)
                rank[order] = np.arange(len(row)) - np.searchsorted(ordered, ordered) + seen[ordered]
                seen += np.bincount(length, minlength=window + 1)
                offsets = np.append(begin[row] + start, begin[-1]) * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + texts.first)), pa.array(start), pa.array(length),
                     pa.array(tokens[row]), pa.array(np.full(len(row), task, np.int64)), pa.array(rank),
                     pa.LargeBinaryArray.from_buffers(
                         pa.large_binary(), len(row), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))]
                     ).cast(pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "task", "rank", "ids"])
    return rows


def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """Rows (a, k, b): k pieces of length a and one of length b, or none if b is 0, fill the
    window exactly. ``lengths`` are the lengths that occur."""
    lengths = lengths[lengths < window]
    most = window // lengths
    a = np.repeat(lengths, most)
    k = np.arange(len(a)) - np.repeat(np.cumsum(most) - most, most) + 1
    b = window - a * k
    occurs = np.zeros(window + 1, bool)
    occurs[lengths] = occurs[0] = True
    # with k = 1 each pair stands once; a == b is k + 1 pieces of one length
    use = occurs[b] & (a != b) & ((k > 1) | (a > b))
    return np.stack([a, k, b], axis=1)[use]


def least_squares(combos: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """How often to repeat each combination so that the lengths used come closest to
    ``counts``; multiplicative updates keep all repeats non-negative."""
    a, k, b = combos.T
    one = (b > 0).astype(float)
    wanted = k * counts[a] + one * counts[b]
    repeats = np.full(len(a), counts.sum() / max(len(a), 1) / 2)
    for _ in range(steps):
        used = np.bincount(a, k * repeats, len(counts)) + np.bincount(b, one * repeats, len(counts))
        repeats *= wanted / np.maximum(k * used[a] + one * used[b], 1e-12)
    return repeats


@dataclass
class Plan:
    """Where the pieces of each length go: those ranked ``rank`` up to the next row's rank go
    to place + (n // uses) * stride + (n % uses) * length, n counting from ``rank``. Places
    count tokens over all sequences."""

    length: np.ndarray
    rank: np.ndarray
    uses: np.ndarray
    place: np.ndarray
    stride: int

    def places(self, length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        keys = (self.length << _RANK_BITS) + self.rank
        at = np.searchsorted(keys, (length << _RANK_BITS) + rank, side="right") - 1
        turn, slot = np.divmod(rank - self.rank[at], self.uses[at])
        return self.place[at] + turn * self.stride + slot * length


def plan_sequences(counts: np.ndarray, window: int) -> Plan:
    """Deal ``counts[n]`` pieces of each length n to sequences of ``window`` tokens.

    The work depends on the number of different lengths, not on the number of pieces.
    Combinations that would leave a sequence less than WELL_FILLED give their pieces to a
    last run of sequences, laid end to end and cut at the window.
    """
    left, taken, sequences, rows = counts.copy(), np.zeros_like(counts), 0, []

    def repeat(parts: list[tuple[int, int]], times: int) -> None:
        nonlocal sequences
        place = sequences * window
        for length, uses in parts:
            rows.append((length, taken[length], uses, place))
            place += length * uses
            taken[length] += uses * times
            left[length] -= uses * times
        sequences += times

    if counts[window]:
        repeat([(window, 1)], int(counts[window]))
    combos = combinations(np.flatnonzero(counts), window)
    wanted = np.floor(least_squares(combos, counts)).astype(np.int64)
    for i in np.argsort(-wanted, kind="stable")[:np.count_nonzero(wanted)]:
        a, k, b = combos[i].tolist()
        times = int(min(wanted[i], left[a] // k, left[b] if b else wanted[i]))
        if times:
            repeat([(a, k), (b, 1)] if b else [(a, k)], times)

    sizes, loose = np.flatnonzero(left).tolist(), []
    while sizes:
        parts, room, at = [], window, len(sizes) - 1
        while at >= 0:
            uses = min(room // sizes[at], int(left[sizes[at]]))
            parts.append((sizes[at], uses))
            room -= uses * sizes[at]
            at = min(at, bisect_right(sizes, room)) - 1
        times = min(int(left[n]) // uses for n, uses in parts)
        if room > (1 - WELL_FILLED) * window:
            loose += [(n, uses * times) for n, uses in parts]
            for n, uses in parts:
                left[n] -= uses * times
        else:
            repeat(parts, times)
        sizes = [n for n in sizes if left[n]]
    place = sequences * window
    for length, n in loose:
        rows.append((length, taken[length], n, place))
        taken[length] += n
        place += length * n
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return Plan(*table.T, window)


def _place(plan: Plan):
    def rows(batches):
        for batch in batches:
            places = plan.places(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "length", "doc_tokens", "ids")), pa.array(places)],
                ["doc_id", "start", "length", "doc_tokens", "ids", "place"])
    return rows


def pack_documents(docs: DataFrame, window: int = 4096, end_id: int = 2, id_col: str = "doc_id",
                   text_col: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """Token ids of all documents, in pieces that fill sequences of ``window`` tokens.

    Returns one row per piece: doc_id, start (ids of its document before it), length,
    doc_tokens (with the end mark), ids (binary, little-endian unsigned 32-bit), sequence_id
    and offset (gapless from 0). Each document is encoded whole and followed by ``end_id``; a
    null or empty text is the end mark alone. Rows that repeat, with or without an id, are
    packed one by one. An empty table gives an empty result. The tokenizer must not join
    characters across white space.

    A document longer than the window is cut into full windows and a rest. Only the number of
    pieces of each length goes to the driver, and the plan made from it has a few rows for
    each length.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = scratch.store(source.mapInArrow(
        _cut(window, end_id, tokenizer_path),
        "doc_id long, start long, length long, doc_tokens long, task long, rank long, ids binary"))
    by_task = pieces.groupBy("length", "task").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = scratch.store(by_task.withColumn("first", F.coalesce(F.sum("count").over(before), F.lit(0))))
    counts = np.zeros(window + 1, np.int64)
    for r in firsts.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[r["length"]] = r["n"]
    ranked = pieces.join(firsts.drop("count"), ["length", "task"]).withColumn("rank", F.col("rank") + F.col("first"))
    placed = ranked.select("doc_id", "start", "length", "doc_tokens", "ids", "rank").mapInArrow(
        _place(plan_sequences(counts, window)),
        "doc_id long, start long, length long, doc_tokens long, ids binary, place long")
    # a piece that meets the end of its sequence goes on in the next
    room = window - F.col("place") % window
    parts = F.when(F.col("length") <= room, F.array(F.struct(F.lit(0).cast("long").alias("skip"), F.col("length").alias("n")))) \
        .otherwise(F.array(F.struct(F.lit(0).cast("long").alias("skip"), room.alias("n")),
                           F.struct(room.alias("skip"), (F.col("length") - room).alias("n"))))
    at = F.col("place") + F.col("part.skip")
    return placed.withColumn("part", F.explode(parts)).select(
        "doc_id", (F.col("start") + F.col("part.skip")).alias("start"), F.col("part.n").alias("length"), "doc_tokens",
        F.substring("ids", (4 * F.col("part.skip") + 1).cast("int"), (4 * F.col("part.n")).cast("int")).alias("ids"),
        F.floor(at / window).alias("sequence_id"), (at % window).alias("offset"))
