"""Find benchmark passages in documents, also with words replaced, by spaced-seed hashing.

A seed is a fixed mask over neighbouring words that ignores some of them. Where a document
and a benchmark item agree on the words that one mask looks at, the words around the hit are
compared one by one. The masks are chosen together: wherever words are replaced in a stretch
with 13 equal words or more, and four in five of its words equal, one of the masks fits.
An item shorter than the shortest mask is one seed as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.words import mix, text_blocks, words_of

MASKS = ("11111111", "111101011", "110010001111", "10100110111", "1101110000101")
BLOCK_WORDS = 2_000_000
_FILTER_BITS = 22
_MOST_PAIRS = 1_000_000


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """A hash of the words that ``mask`` looks at, for each place where it fits."""
    n = max(len(hashes) - len(mask) + 1, 0)
    out = np.full(n, int(mask, 2), np.uint64)
    for i, look in enumerate(mask):
        if look == "1":
            out *= np.uint64(0xD6E8FEB86659FD93)
            out += hashes[i:i + n]
    return mix(out)


def fullest_overlap(same: np.ndarray, penalty: int = 4) -> tuple[int, int, int]:
    """Of all stretches [start, end) with at most one other word for every ``penalty`` equal
    ones, the one with the most equal words; and their number."""
    equal = np.concatenate([[0], np.cumsum(same)])
    total = (penalty + 1) * equal - penalty * np.arange(len(equal))
    # from each start, the last end at which the total hasn't fallen
    highest = np.maximum.accumulate(total[::-1])
    end = len(same) - np.searchsorted(highest, total)
    start = int((equal[end] - equal).argmax())
    inside = start + np.flatnonzero(same[start:end[start]])
    return (int(inside[0]), int(inside[-1]) + 1, len(inside)) if len(inside) else (0, 0, 0)


class SeedIndex:
    """Seeds of one block of benchmark items, small enough for every task."""

    def __init__(self, items: pa.Table) -> None:
        self.ids = items["item_id"].to_numpy()
        hashes, splits, base = [], [0], 0
        for texts in text_blocks(items["text"]):
            words = words_of(texts)
            hashes.append(words.hash)
            splits.extend(words.splits[1:] + base)
            base += len(words.hash)
        self.words = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        self.splits = np.array(splits, np.int64)
        sizes = np.diff(self.splits)
        short = [int(n) for n in np.unique(sizes) if 0 < n < len(MASKS[0])]
        self.masks, self.seeds, self.places, self.maybe = [*MASKS, *("1" * n for n in short)], [], [], []
        for mask in self.masks:
            found = seeds(self.words, mask)
            place = np.arange(len(found))
            inside = self.item(place) == self.item(place + len(mask) - 1)
            if mask not in MASKS:
                inside &= sizes[self.item(place)] == len(mask)
            found, place = found[inside], place[inside]
            order = np.argsort(found, kind="stable")
            self.seeds.append(found[order])
            self.places.append(place[order])
            maybe = np.zeros(1 << _FILTER_BITS, bool)
            maybe[found >> np.uint64(64 - _FILTER_BITS)] = True
            self.maybe.append(maybe)

    def item(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.splits, place, side="right") - 1

    def alignments(self, hashes: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Each text, item and distance between them at which some mask agrees, in order.
        Text i is ``hashes[splits[i]:splits[i + 1]]``."""
        # one number for each alignment
        lines, items, reach = [], max(len(self.ids), 1), len(self.words)
        span = len(hashes) + reach + 1
        for mask, known, places, maybe in zip(self.masks, self.seeds, self.places, self.maybe, strict=True):
            found = seeds(hashes, mask)
            at = np.flatnonzero(maybe[found >> np.uint64(64 - _FILTER_BITS)])
            low = np.searchsorted(known, found[at], side="left")
            count = np.searchsorted(known, found[at], side="right") - low
            # texts and items that go on repeating a word meet at every pair of places
            for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(count) // _MOST_PAIRS)) + 1):
                n = count[part]
                there = places[np.repeat(low[part], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
                here = np.repeat(at[part], n)
                row = np.searchsorted(splits, here, side="right") - 1
                lines.append(np.unique((row * items + self.item(there)) * span + here - there + reach))
        both, shift = np.divmod(np.unique(np.concatenate(lines)), span)
        return np.stack([*np.divmod(both, items), shift - reach], axis=1)


def _scan(index: SeedIndex, least_words: int):
    def rows(batches):
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                words = words_of(texts)
                best: dict[tuple[int, int], tuple[int, int, int]] = {}
                for r, item, shift in index.alignments(words.hash, words.splits).tolist():
                    size = index.splits[item + 1] - index.splits[item]
                    most = best.get((r, item), (0, 0, 0))[2]
                    if most == size:
                        continue
                    low = max(index.splits[item], words.splits[r] - shift)
                    high = min(index.splits[item + 1], words.splits[r + 1] - shift)
                    start, end, same = fullest_overlap(index.words[low:high] == words.hash[low + shift:high + shift])
                    if same >= max(min(least_words, size), most + 1):
                        best[r, item] = low + shift + start - words.splits[r], end - start, same
                r, item, start, n, same = np.array([k + v for k, v in best.items()], np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(r + texts.first)), pa.array(index.ids[item]),
                     pa.array(start), pa.array(n), pa.array(same)],
                    ["doc_id", "item_id", "first_word", "n_words", "n_equal"])
    return rows


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", least_words: int = 13) -> DataFrame:
    """Stretches of documents that repeat a benchmark item, replaced words allowed.

    Returns doc_id, item_id, first_word (0-based), n_words and n_equal for every document and
    item that have a stretch in which at least ``least_words`` words, or all of a shorter
    item, are equal and at least four in five of the stretch; of several stretches, the first
    with the most equal words. Words are runs without ASCII white space, and letter case is
    ignored. Null and empty texts overlap with nothing; rows that repeat are reported for each row; items without an id
    are left out. Without documents or items the result is empty.

    Each task holds the seeds of one block of items with about ``BLOCK_WORDS`` words; more
    items mean more blocks, each of which meets all documents.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.lower(F.col(text_col).cast("string")).alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.lower(F.col(item_text_col).cast("string")).alias("text")) \
        .where("item_id is not null")
    letters = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-letters // (6 * BLOCK_WORDS)))
    schema = "doc_id long, item_id long, first_word long, n_words long, n_equal long"
    out = spark.createDataFrame([], schema)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        found = source.mapInArrow(_scan(SeedIndex(part), least_words), schema)
        out = found if block == 0 else out.union(found)
    return out
