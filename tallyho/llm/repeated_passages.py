"""Remove passages that stand in more than one place, by a depth-limited radix sort.

Every byte position starts a suffix, and suffixes are told apart only through their first
``length`` bytes, their windows. Digits go from coarse to fine. A pass keeps the groups of
windows that are still equal and drops those that stand alone; the groups left after the
last digit are exactly the repeated windows. Equal groups are all that the sort is for, so
a pass groups by the digit instead of ordering it:

1. the lowest fingerprint of the window's ``GRAM``-byte strings, its anchor. Neighbouring
   windows mostly share their anchor, so one row stands for a run of windows;
2. the text of the whole run: equal runs are repeated as a whole and count as one later;
3. for strips of ``STRIP`` windows, the bytes that all windows of the strip have in common;
4. for single windows, the bytes that are left.

Passages measured in words go the same way, with word hashes in place of bytes. Their windows
are few, so step 3 is left out and step 4 compares whole windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.scratch import Scratch
from tallyho.llm.words import Texts, all_span_hashes, byte_sums, mix, rolling, span_hash, text_blocks, words_of

GRAM = 32
WORD_GRAM = 8
STRIP = 16
_PLACE_BITS = 24
_PIECE = 1 << 23

_RUN = ["anchor", "whole", "lead", "n"]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def runs(sums: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> dict[str, np.ndarray]:
    """Maximal runs of neighbouring windows with one anchor, from the rolling sums of all bytes
    (or words) and the bounds of the texts in them.

    row: the text's row; at: the first window's start in the text; n: windows; lead: bytes
    from the first window's start to the anchor; anchor and whole: fingerprints of the
    anchor's string and of all bytes of the run.
    """
    size = len(sums) - 1
    found = []
    for base in range(0, size - length + 1, _PIECE):
        end = min(base + _PIECE + length - 1, size)
        grams = all_span_hashes(sums, base, end, gram)
        places = np.arange(len(grams), dtype=np.uint64)
        low = _lowest((grams >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | places, length - gram + 1)
        anchor = (low & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        edges = bounds[(bounds >= base) & (bounds < base + len(anchor))] - base
        first = np.union1d(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, np.append(edges, 0))
        row = np.searchsorted(bounds, first + base, side="right") - 1
        last = np.minimum(np.append(first[1:], len(anchor)) - 1, bounds[row + 1] - length - base)
        keep = last >= first
        first, last, row = first[keep], last[keep], row[keep]
        at = anchor[first]
        found.append((row, first + base - bounds[row], last - first + 1, at - first,
                      span_hash(sums, at + base, at + base + gram),
                      span_hash(sums, first + base, last + base + length)))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 6
    return dict(zip(["row", "at", "n", "lead", "anchor", "whole"], columns, strict=True))


def strips(texts: Texts, row: np.ndarray, at: np.ndarray, n: np.ndarray, lead: np.ndarray,
           length: int) -> dict[str, np.ndarray]:
    """Cut runs into strips: windows whose distance to the anchor has one value // STRIP.

    run: position of the run; strip: that value; low, high: the distances, modulo STRIP;
    core: fingerprint of the strip's number and the bytes common to its windows; rest: the
    STRIP - 1 bytes before and after the core, 0 where no window of the run reaches. The
    window at distance j adds to the core ``rest[STRIP - 1 - j:2 * (STRIP - 1) - j]``.
    """
    side = STRIP - 1
    begin = texts.bounds[row] + at
    anchor = begin + lead
    nearest = lead - n + 1
    count = lead // STRIP - nearest // STRIP + 1
    run = np.repeat(np.arange(len(row)), count)
    strip = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + (nearest // STRIP)[run]
    low = np.maximum(nearest[run], strip * STRIP)
    high = np.minimum(lead[run], strip * STRIP + side)
    core = anchor[run] - strip * STRIP
    core_end = core - side + length
    sums = byte_sums(texts.data)
    prints = mix(span_hash(sums, core, core_end) + strip.astype(np.uint64))
    steps = np.arange(side)
    where = np.concatenate([core[:, None] - side + steps, core_end[:, None] + steps], axis=1)
    reached = (where >= (anchor[run] - high)[:, None]) & (where < (anchor[run] - low)[:, None] + length)
    rest = np.where(reached, texts.data[np.where(reached, where, 0)], 0).astype(np.uint8)
    return {"run": run, "strip": strip, "low": low - strip * STRIP, "high": high - strip * STRIP,
            "core": prints, "rest": rest}


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _word_sums(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = words_of(texts, fold_case=False)
    return rolling(words.hash), words.splits


def _find_runs(length: int, in_words: bool):
    def rows(batches):
        for batch in batches:
            for texts in text_blocks(batch.column(2)):
                sums, bounds = _word_sums(texts) if in_words else (byte_sums(texts.data), texts.bounds)
                r = runs(sums, bounds, length, WORD_GRAM if in_words else GRAM)
                take = pa.array(r["row"] + texts.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(take), batch.column(1).take(take), pa.array(r["at"]),
                     _signed(r["anchor"]), _signed(r["whole"]), pa.array(r["lead"], pa.int32()),
                     pa.array(r["n"], pa.int32())],
                    ["doc_id", "text_hash", "at", *_RUN])
    return rows


def _find_strips(length: int):
    def rows(batches):
        for batch in batches:
            wanted = batch.column(1)
            ends = np.concatenate([[0], np.cumsum(wanted.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            fields = wanted.flatten()
            run_id, times, at, lead, n = (fields.field(i).to_numpy(zero_copy_only=False) for i in range(5))
            for texts in text_blocks(batch.column(0)):
                lo, hi = ends[texts.first], ends[texts.first + len(texts)]
                row = np.searchsorted(ends, np.arange(lo, hi), side="right") - 1 - texts.first
                # a few thousand runs at a time bound the memory
                for i in range(0, hi - lo, 20_000):
                    part = slice(lo + i, min(lo + i + 20_000, hi))
                    s = strips(texts, row[i:i + 20_000], at[part].astype(np.int64), n[part].astype(np.int64),
                               lead[part].astype(np.int64), length)
                    width = 2 * (STRIP - 1)
                    rest = pa.FixedSizeBinaryArray.from_buffers(
                        pa.binary(width), len(s["rest"]), [None, pa.py_buffer(s["rest"].tobytes())])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(run_id[part][s["run"]]), pa.array(times[part][s["run"]]), pa.array(s["strip"], pa.int32()),
                         pa.array(s["low"], pa.int32()), pa.array(s["high"], pa.int32()),
                         _signed(s["core"]), rest.cast(pa.binary())],
                        ["run_id", "times", "strip", "low", "high", "core", "rest"])
    return rows


def _find_word_windows(length: int):
    def rows(batches):
        for batch in batches:
            wanted = batch.column(1)
            ends = np.concatenate([[0], np.cumsum(wanted.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            fields = wanted.flatten()
            run_id, times, at, lead, n = (fields.field(i).to_numpy(zero_copy_only=False) for i in range(5))
            for texts in text_blocks(batch.column(0)):
                sums, bounds = _word_sums(texts)
                runs_here = np.arange(ends[texts.first], ends[texts.first + len(texts)])
                row = np.searchsorted(ends, runs_here, side="right") - 1 - texts.first
                count = n[runs_here]
                run = np.repeat(runs_here, count)
                step = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
                first = np.repeat(bounds[row], count) + at[run] + step
                yield pa.RecordBatch.from_arrays(
                    [pa.array(run_id[run]), pa.array(times[run]), pa.array((lead[run] - step).astype(np.int32)),
                     _signed(span_hash(sums, first, first + length))], ["run_id", "times", "j", "print"])
    return rows


def _join_windows(batches):
    """Turn each row's list of numbers into its stretches of consecutive numbers."""
    for batch in batches:
        lists = batch.column(1)
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        code = np.unique((row.astype(np.int64) << 32) + lists.flatten().to_numpy())
        new = np.flatnonzero(np.append(True, np.diff(code) != 1)[:len(code)])
        first, last = code[new], code[np.append(new[1:], len(code))[:len(new)] - 1]
        offsets = np.searchsorted(first >> 32, np.arange(len(lists) + 1))
        low = np.int64((1 << 32) - 1)
        pairs = pa.StructArray.from_arrays([pa.array((first & low).astype(np.int32)),
                                            pa.array((last & low).astype(np.int32))], ["a", "b"])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)], ["run_id", "far"])


def merge(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join spans that overlap or touch."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.concatenate([[True], start[1:] > reach[:-1]])
    return start[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def long_stretches(data: np.ndarray, start: np.ndarray, end: np.ndarray, length: int,
                   least_words: int, least_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Join the spans whose windows of ``length`` bytes follow each other, and keep those with
    ``least_words`` whole words or ``least_bytes`` bytes."""
    start, end = merge(start, end - length + 1)
    end = end + length - 1
    words = words_of(Texts(0, data, np.array([0, len(data)])))
    whole = np.searchsorted(words.end, end, side="right") - np.searchsorted(words.start, start)
    keep = (whole >= least_words) | (end - start >= least_bytes)
    return start[keep], end[keep]


def _spans_of(found: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    if found.values is None or not len(found.values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return found.values.field(0).to_numpy(), found.values.field(1).to_numpy()


def left_over(data: np.ndarray, start: np.ndarray, end: np.ndarray,
              whole_characters: bool) -> tuple[bytes, np.ndarray, np.ndarray]:
    """What is left of a text without its spans, and the spans that went."""
    if not len(start):
        return data.tobytes(), start, end
    start, end = merge(start, end)
    if whole_characters:
        inside = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            start, end = start + inside[start], end - inside[end]
    drop = np.zeros(len(data) + 1, np.int8)
    drop[start] += 1
    drop[end] -= 1
    return data[np.cumsum(drop[:-1]) == 0].tobytes(), start, end


def _cut(length: int, least_words: int, least_bytes: int, whole_characters: bool, passages: bool):
    def rows(batches):
        for batch in batches:
            kept, starts, ends, left = [], [], [], []
            for texts in text_blocks(batch.column(1)):
                for i in range(len(texts)):
                    data = texts.data[texts.bounds[i]:texts.bounds[i + 1]]
                    start, end = _spans_of(batch.column(2)[texts.first + i])
                    if least_words and len(start):
                        start, end = long_stretches(data, start, end, length, least_words, least_bytes)
                    if passages:
                        first, last = _spans_of(batch.column(3)[texts.first + i])
                        if len(first):
                            words = words_of(Texts(0, data, np.array([0, len(data)])))
                            first, last = words.start[first], words.end[last - 1]
                        left.append(left_over(data, np.append(start, first), np.append(end, last), True)[0])
                    for column, value in zip((kept, starts, ends), left_over(data, start, end, whole_characters), strict=True):
                        column.append(value)
            lists = pa.list_(pa.int64())
            text = {"text": pa.array(left, pa.binary())} if passages else {}
            carried = slice(3 + passages, None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(starts, lists), pa.array(ends, lists),
                 *text.values(), *batch.columns[carried]],
                ["doc_id", "kept", "starts", "ends", *text, *batch.schema.names[carried]])
    return rows


def _byte_windows(texts: DataFrame, scratch: Scratch, length: int) -> DataFrame:
    """Distance to the anchor of every repeated window of each run: (run_id, windows)."""
    pieces = scratch.store(texts.mapInArrow(
        _find_strips(length), "run_id long, times long, strip int, low int, high int, core long, rest binary"))

    # strips that are equal as a whole, then single windows where a core has several strips
    strip = ["core", "low", "high", "rest"]
    # The join below needs this filter on one side. With it on both, Spark shuffles the strips once for the two.
    kinds = pieces.where("core is not null").groupBy(*strip).agg(F.sum("times").alias("times"))
    shared = kinds.groupBy("core").agg(F.count("times").alias("kinds")).where("kinds > 1")
    kinds = scratch.store(kinds.join(shared.select("core", F.lit(True).alias("shared")), "core", "left")
                          .where("shared or times > 1"))
    tail = F.substring("rest", F.lit(STRIP) - F.col("j"), F.lit(STRIP - 1))
    single = kinds.where("shared").withColumn("j", F.explode(F.sequence("low", "high"))).withColumn("tail", tail)
    repeated = single.groupBy("core", "j", "tail").agg(F.sum("times").alias("all")).where("all > 1").drop("all")
    marked = single.where("times = 1").join(repeated, ["core", "j", "tail"]) \
        .groupBy(*strip).agg(F.collect_list("j").alias("js")) \
        .union(kinds.where("times > 1").select(*strip, F.sequence("low", "high")))
    return pieces.join(marked, strip).groupBy("run_id").agg(
        F.flatten(F.collect_list(F.transform("js", lambda j: F.col("strip") * STRIP + j))).alias("windows"))


def _word_windows(texts: DataFrame, scratch: Scratch, length: int) -> DataFrame:
    """:func:`_byte_windows` for windows of words."""
    pieces = scratch.store(texts.mapInArrow(_find_word_windows(length), "run_id long, times long, j int, print long"))
    repeated = pieces.groupBy("print").agg(F.sum("times").alias("all")).where("all > 1")
    return pieces.join(repeated, "print").groupBy("run_id").agg(F.collect_list("j").alias("windows"))


def repeated_spans(source: DataFrame, scratch: Scratch, length: int, in_words: bool = False) -> DataFrame:
    """The spans of each text whose windows of ``length`` bytes (or words) are repeated, counted
    in the same unit: (id, hash, spans)."""
    steps = Scratch(source.sparkSession, "repeated-windows")
    found = steps.store(source.select("doc_id", "text_hash", "text").mapInArrow(
        _find_runs(length, in_words), "doc_id long, text_hash long, at long, anchor long, whole long, lead int, n int"))
    again = found.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    # one row per distinct run, with one of its places
    distinct = steps.store(
        found.join(again, "anchor").groupBy(*_RUN)
        .agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "text_hash", "at")).alias("place"))
        .withColumn("run_id", F.monotonically_increasing_id()))
    mixed = distinct.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    wanted = distinct.join(mixed, "anchor", "left_semi").groupBy(
        F.col("place.doc_id").alias("id"), F.col("place.text_hash").alias("hash")) \
        .agg(F.collect_list(F.struct("run_id", "times", "place.at", "lead", "n")).alias("runs"))
    texts = source.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))) \
        .select("text", "runs")
    windows = (_word_windows if in_words else _byte_windows)(texts, steps, length) \
        .mapInArrow(_join_windows, "run_id long, far array<struct<a:int,b:int>>")
    whole = F.array(F.struct(F.lit(0).alias("a"), (F.col("n") - 1).alias("b")))
    part = F.transform("far", lambda s: F.struct((F.col("lead") - s["b"]).alias("a"), (F.col("lead") - s["a"]).alias("b")))
    spans = distinct.join(windows, "run_id", "left").where("times > 1 or far is not null").select(
        *_RUN, F.when(F.col("times") > 1, whole).otherwise(part).alias("stretches"))
    places = found.join(spans, _RUN).select("doc_id", "text_hash", "at", F.explode("stretches").alias("s")).select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"),
        F.struct((F.col("at") + F.col("s.a")).alias("start"), (F.col("at") + F.col("s.b") + length).alias("end")).alias("span"))
    out = scratch.store(places.groupBy("id", "hash").agg(F.collect_set("span").alias("spans")))
    steps.drop_all()
    return out


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = 400, whole_characters: bool = False, carry: bool = False,
                             least_words: int = 0, least_bytes: int = 400, passage_words: int = 0) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes (at least ``2 * GRAM``)
    that also starts anywhere else, in another text or the same one, overlaps included.

    Texts are UTF-8 bytes, null counts as empty, and no string spans two rows. All copies
    go, and strings are judged on the input. Returns one row per input row: doc_id, kept
    (binary, what is left), starts and ends (the removed spans in order, none touching).
    ``whole_characters`` keeps characters that a span would cut in part, so ``kept`` is
    valid UTF-8. ``carry`` adds ``row``, a struct of the input row's columns other than the
    text. Rows that repeat, with or without an id, count as texts of their own. An
    empty table gives an empty result.

    With ``least_words``, a stretch in which every string of ``length`` bytes is repeated goes
    only if it has that many whole words, or ``least_bytes`` bytes for texts with long words
    or none. ``length`` must then be no more than so many words can take.

    ``passage_words`` adds ``text``: what is left, in whole characters, once every sequence of so
    many words that also starts anywhere else goes too. Any white space may part the words.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be {2 * GRAM} or more")
    if passage_words and passage_words < 2 * WORD_GRAM:
        raise ValueError(f"passage_words must be {2 * WORD_GRAM} or more")
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    carried = [F.struct(*(c for c in docs.columns if c != text_col)).alias("row")] if carry else []
    source = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), *carried) \
        .withColumn("text_hash", F.xxhash64("text"))
    spans = repeated_spans(source, scratch, length)
    schema = "doc_id long, kept binary, starts array<long>, ends array<long>"
    if passage_words:
        passages = repeated_spans(source, scratch, passage_words, in_words=True).withColumnRenamed("spans", "passages")
        spans = spans.unionByName(passages, allowMissingColumns=True).groupBy("id", "hash") \
            .agg(*(F.any_value(c, F.lit(True)).alias(c) for c in ("spans", "passages")))
        schema += ", text binary"
    if carry:
        schema += f", row {source.schema['row'].dataType.simpleString()}"
    cut = source.join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left") \
        .select("doc_id", "text", *spans.columns[2:], *(["row"] if carry else [])) \
        .mapInArrow(_cut(length, least_words, least_bytes, whole_characters, passage_words > 0), schema)
    return cut.withColumn("text", F.col("text").cast("string")) if passage_words else cut
