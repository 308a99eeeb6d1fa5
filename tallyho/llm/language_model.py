"""Score texts with a bigram model smoothed by deleted interpolation.

The chance of a word is a mixture of its share after the word before it, its share among all
words, and an equal chance for every word. The weights depend on how often the word before
was seen, and expectation-maximisation finds them on counts from which each document's own
words were deleted.

Counts cover the whole corpus and never meet in one place. Documents are handled in blocks.
A block asks for the counts of its different words and pairs; the hash range that a word or
pair falls into decides which task adds up its counts and answers. Hashes have 56 bits, so
among a trillion pairs about one in 36,000 shares its count with another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.scratch import Scratch
from tallyho.llm.words import mix, text_blocks, words_of

BLOCK_BYTES = 2 << 20
RANGE_TOKENS = 2_000_000
_END, _START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_LEVELS = 2  # steps for each doubling of a chance in the table that the weights are learned from
_KEY_BITS = 56


def to_planes(values: np.ndarray) -> bytes:
    """Whole numbers from 0 up in as few bytes each as the largest needs: first the lowest byte of
    every value, then the next bytes. Like bytes next to each other compress well."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    planes = values.astype("<u8").view(np.uint8).reshape(len(values), 8).T
    return bytes([width]) + planes[:width].tobytes()


def from_planes(data: bytes) -> np.ndarray:
    """Undo :func:`to_planes`."""
    planes = np.frombuffer(data, np.uint8)[1:].reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :data[0]] = planes.T
    return out.view("<i8").ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending 64-bit values as the planes of their steps."""
    return to_planes(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    """Undo :func:`pack_sorted`."""
    return np.cumsum(from_planes(data).view(np.uint64), dtype=np.uint64)


class Block:
    """Words of some documents, and the keys under which words and pairs are counted."""

    def __init__(self, words: np.ndarray, tokens: np.ndarray, ends: np.ndarray, learned: np.ndarray) -> None:
        """words: different words' hashes; tokens: positions in it; ends: bounds of the
        documents; learned: which documents belong to the training."""
        self.row = np.repeat(np.arange(len(learned)), np.diff(ends))
        self.learned = learned[self.row]
        self.first = np.zeros(len(tokens), bool)
        self.first[ends[:-1]] = True
        word = words[tokens]
        before = np.where(self.first, _START, np.roll(word, 1))
        # the lowest bit tells words from pairs
        spare = np.uint64(64 - _KEY_BITS)
        single = mix(word) >> spare | np.uint64(1)
        pair = mix(before * np.uint64(0xD6E8FEB86659FD93) + word) >> spare & ~np.uint64(1)
        self.keys, where = np.unique(np.concatenate([single, pair]), return_inverse=True)
        self.word, self.pair = where[:len(tokens)], where[len(tokens):]

    def counts(self) -> np.ndarray:
        """How often each key stands in the block's training documents."""
        return np.bincount(self.word[self.learned], minlength=len(self.keys)) \
            + np.bincount(self.pair[self.learned], minlength=len(self.keys))

    def own_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often each token's word, pair and word before stand in its own document."""
        def within(keys: np.ndarray) -> np.ndarray:
            _, where, times = np.unique((self.row << 32) + keys, return_inverse=True, return_counts=True)
            return times[where]
        word, pair = within(self.word), within(self.pair)
        return word, pair, np.where(self.first, 1, np.roll(word, 1))


def _encode(batches):
    task, made = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        for texts in text_blocks(batch.column(1), BLOCK_BYTES):
            found = words_of(texts)
            words, tokens = np.unique(np.insert(found.hash, found.splits[1:], _END), return_inverse=True)
            ends = found.splits + np.arange(len(found.splits))
            part = slice(texts.first, texts.first + len(texts))
            learned = batch.column(2).to_numpy(zero_copy_only=False)[part]
            yield pa.RecordBatch.from_pylist([{
                "block": task + made, "doc_ids": batch.column(0)[part].to_pylist(), "learned": learned.tolist(),
                "ends": ends.tolist(), "words": pack_sorted(words), "tokens": to_planes(tokens),
                "n_learned": int(np.diff(ends)[learned].sum())}], _BLOCKS)
            made += 1


_BLOCKS = pa.schema([
    ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("learned", pa.list_(pa.bool_())), ("ends", pa.list_(pa.int64())),
    ("words", pa.binary()), ("tokens", pa.binary()), ("n_learned", pa.int64())])


def _read(row: dict) -> Block:
    return Block(unpack_sorted(row["words"]), from_planes(row["tokens"]),
                 np.array(row["ends"], np.int64), np.array(row["learned"], bool))


def _rows(batches):
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _ask(bits: int):
    """For each range of keys that a block needs, one row with the keys and the block's counts."""
    def rows(batches):
        for row in _rows(batches):
            block = _read(row)
            counts = block.counts()
            # all keys of a range begin alike, so the rest tells them apart
            rest = block.keys & np.uint64((1 << _KEY_BITS - bits) - 1)
            part = (block.keys >> np.uint64(_KEY_BITS - bits)).astype(np.int64)
            cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
            for i in range(0, len(cuts) - 1, 1000):
                spans = list(zip(cuts[i:i + 1000].tolist(), cuts[i + 1:i + 1001].tolist(), strict=False))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[[a for a, _ in spans]]), pa.array([row["block"]] * len(spans), pa.int64()),
                     pa.array([pack_sorted(rest[a:b]) for a, b in spans], pa.binary()),
                     pa.array([to_planes(counts[a:b]) for a, b in spans], pa.binary())],
                    ["part", "block", "keys", "counts"])
    return rows


def _answer(table: pa.Table) -> pa.Table:
    """Add up the counts of one range of keys and give each block those that it asked for.
    One more row, without a block, has the number of different training words."""
    # made of the ends of keys, which are unique within a range
    asked = [unpack_sorted(k) for k in table["keys"].to_pylist()]
    keys, where = np.unique(np.concatenate(asked), return_inverse=True)
    total = np.bincount(where, np.concatenate([from_planes(c) for c in table["counts"].to_pylist()]), len(keys)).astype("<i8")
    known = int(np.count_nonzero(total[(keys & np.uint64(1)) == 1]))
    cuts = np.cumsum([0, *map(len, asked)])
    answers = [to_planes(total[where[a:b]]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.table({"part": pa.array([table["part"][0].as_py()] * (len(asked) + 1), pa.int64()),
                     "block": pa.array([*table["block"].to_pylist(), None], pa.int64()),
                     "totals": pa.array([*answers, None], pa.binary()),
                     "known": pa.array([0] * len(asked) + [known], pa.int64())})


def _shares(word: np.ndarray, pair: np.ndarray, before: np.ndarray, tokens: np.ndarray | int) -> tuple[np.ndarray, ...]:
    """For each token: size class of the count of the word before, share after that word,
    share among all words."""
    return np.frexp(before.astype(float))[1], pair / np.maximum(before, 1), word / np.maximum(tokens, 1)


def _level(chance: np.ndarray) -> np.ndarray:
    return np.where(chance > 0, 1 + np.round(-_LEVELS * np.log2(np.maximum(chance, 1e-30))), 0).astype(np.int64)


def _before(word: np.ndarray, ends: np.ndarray, docs: int) -> np.ndarray:
    """Counts of the words before, given the words' own; each text starts after one mark."""
    out = np.roll(word, 1)
    out[ends[:-1]] = docs
    return out


def _count(tokens: int, docs: int):
    """For each block, its tokens' counts, and how many training tokens have about the same
    chances once their own document's counts are left out."""
    def rows(batches):
        for row in _rows(batches):
            block = _read(row)
            totals = np.concatenate([from_planes(a["totals"]) for a in row["answers"]])
            word, pair = totals[block.word], totals[block.pair]
            own_word, own_pair, own_before = block.own_counts()
            size, after, alone = _shares(
                word - own_word, pair - own_pair, _before(word, np.array(row["ends"]), docs) - own_before,
                tokens - np.bincount(block.row)[block.row])
            code = ((size.astype(np.int64) << 32) + (_level(after) << 16) + _level(alone))[block.learned]
            code, times = np.unique(code, return_counts=True)
            yield pa.RecordBatch.from_pylist([{
                "doc_ids": row["doc_ids"], "learned": row["learned"], "ends": row["ends"], "word": to_planes(word),
                "pair": to_planes(pair), "code": code.tolist(), "times": times.tolist()}], _COUNTED)
    return rows


_COUNTED = pa.schema([
    ("doc_ids", pa.list_(pa.int64())), ("learned", pa.list_(pa.bool_())), ("ends", pa.list_(pa.int64())),
    ("word", pa.binary()), ("pair", pa.binary()), ("code", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])


def learn_weights(code: np.ndarray, times: np.ndarray, known: int, steps: int = 100) -> np.ndarray:
    """Expectation-maximisation of the three weights for each size class of the word before."""
    chance = [np.where(c > 0, 2.0 ** ((1 - c) / _LEVELS), 0) for c in ((code >> 16) & 0xFFFF, code & 0xFFFF)]
    parts = np.stack([*chance, np.full(len(code), 1 / (known + 1))], axis=1)
    size = code >> 32
    weights = np.full((65, 3), 1 / 3)
    for _ in range(steps):
        share = weights[size] * parts
        share *= (times / share.sum(axis=1))[:, None]
        # one part in a hundred of a token for each keeps every weight above zero
        new = np.stack([np.bincount(size, s, 65) for s in share.T], axis=1) + 0.01
        weights = new / new.sum(axis=1, keepdims=True)
    return weights


def _score(tokens: int, docs: int, known: int, weights: np.ndarray):
    def rows(batches):
        for row in _rows(batches):
            count, ends, n = from_planes(row["word"]), np.array(row["ends"], np.int64), len(row["doc_ids"])
            doc = np.repeat(np.arange(n), np.diff(ends))
            size, after, alone = _shares(count, from_planes(row["pair"]), _before(count, ends, docs), tokens)
            mixed = weights[size]
            # a word before that was never seen says nothing, so the others share its weight
            mixed = np.where((size == 0)[:, None], mixed * [0, 1, 1], mixed)
            if not tokens:
                mixed = mixed * [0, 0, 1]
            mixed /= mixed.sum(axis=1, keepdims=True)
            chance = mixed[:, 0] * after + mixed[:, 1] * alone + mixed[:, 2] / (known + 1)
            base = np.log10((count + 1) / (tokens + known + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["learned"], pa.bool_()),
                 pa.array(np.bincount(doc, minlength=n)), pa.array(np.bincount(doc, count > 0, n).astype(np.int64)),
                 pa.array(np.bincount(doc, base, n)), pa.array(np.bincount(doc, np.log10(chance), n))],
                ["doc_id", "learned", "n_tokens", "n_known", "base_score", "score"])
    return rows


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the documents for which ``learn_from``
    is true.

    Returns doc_id, learned, n_tokens, n_known (tokens that the training has), train_tokens,
    base_score (each word by its own count plus one) and score. Tokens are runs without ASCII
    white space, A-Z read as a-z, and one end mark for each text. A null or empty text is the
    end mark alone. A null in ``learn_from`` counts as false. Rows that repeat are scored, and
    counted, one by one. Without training documents every token has the same chance. An empty
    table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    blocks = scratch.store(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
        F.coalesce(learn_from, F.lit(False)).alias("learned"))
        .mapInArrow(_encode, "block long, doc_ids array<long>, learned array<boolean>, ends array<long>, "
                    "words binary, tokens binary, n_learned long"))
    size = blocks.agg(
        F.coalesce(F.sum("n_learned"), F.lit(0)), F.coalesce(F.sum(F.size(F.filter("learned", lambda x: x))), F.lit(0)),
        F.coalesce(F.sum(F.element_at("ends", -1)), F.lit(0))).first()
    tokens, learned_docs = size[0], size[1]
    bits = max(4, int(size[2] / RANGE_TOKENS).bit_length() + 1)
    answers = scratch.store(
        blocks.mapInArrow(_ask(bits), "part long, block long, keys binary, counts binary")
        .groupBy("part").applyInArrow(_answer, "part long, block long, totals binary, known long"))
    known = answers.agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]
    counted = scratch.store(
        blocks.join(answers.where("block is not null").groupBy("block")
                    .agg(F.array_sort(F.collect_list(F.struct("part", "totals"))).alias("answers")), "block")
        .mapInArrow(_count(tokens, learned_docs), "doc_ids array<long>, learned array<boolean>, ends array<long>, "
                    "word binary, pair binary, code array<long>, times array<long>"))
    scratch.drop(blocks, answers)
    tally = counted.select(F.explode(F.arrays_zip("code", "times")).alias("t")).groupBy("t.code").agg(F.sum("t.times"))
    table = np.array([tuple(r) for r in tally.collect()], np.int64).reshape(-1, 2)
    weights = learn_weights(table[:, 0], table[:, 1], known)
    return counted.select("doc_ids", "learned", "ends", "word", "pair").mapInArrow(
        _score(tokens, learned_docs, known, weights),
        "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double") \
        .withColumn("train_tokens", F.lit(tokens).cast("long"))
