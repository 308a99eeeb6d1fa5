"""Conversations as training text, with a mask over the tokens that the model should learn.

A conversation is rendered as a whole and encoded once. The tokenizer reports the characters
that each token covers, and a binary search in these spans finds the tokens of each turn.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<turn>", "<text>", "</turn>"
TOKENIZER = "byte_bpe_50k.json"
_CONTROL = re.compile(r"\\|<(?=turn>|text>|/turn>|\|endoftext\|>)")
_TURNS = re.compile(f"{TURN}(.*?){TEXT}(.*?){END}", re.DOTALL)


def escape(text: str) -> str:
    """Break control strings with a backslash, so that none is left in the text."""
    return _CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else "<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and where each turn's own text lies in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at = spans[-1][1] + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


def mask_tokens(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in one of the spans; both are sorted."""
    change = np.zeros(len(starts) + 1, np.int64)
    if spans:
        low, high = np.array(spans).T
        first, last = np.searchsorted(ends, low, side="right"), np.searchsorted(starts, high, side="left")
        np.add.at(change, first, last > first)
        np.subtract.at(change, last, last > first)
    return np.cumsum(change[:-1]) > 0


def text_under_mask(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """The characters that masked tokens cover, each once, as they were before escaping."""
    change = np.zeros(len(formatted) + 1, np.int64)
    np.add.at(change, starts[mask], 1)
    np.subtract.at(change, ends[mask], 1)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], np.cumsum(change) > 0, [False]])))
    return unescape("".join(formatted[a:b] for a, b in edges.reshape(-1, 2).tolist()))


def load_tokenizer(path: str | None = None):
    """The byte-level tokenizer with the control strings as tokens of their own, so that no
    token holds characters from both sides of a turn's edge."""
    from tokenizers import Tokenizer, processors

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    tokenizer = Tokenizer.from_file(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    tokenizer.add_special_tokens([TURN, TEXT, END])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def _format(learn: str, path: str | None):
    def rows(batches):
        tokenizer = load_tokenizer(path)
        for batch in batches:
            for i in range(0, len(batch), 64):
                part = batch.slice(i, 64)
                turns = [[(t["role"], t["text"]) for t in c] for c in part.column(1).to_pylist()]
                texts, spans = zip(*map(render, turns), strict=True)
                ids, starts, ends, masks = [], [], [], []
                for code, turn, span in zip(tokenizer.encode_batch(texts, add_special_tokens=False), turns, spans, strict=True):
                    start, end = np.array(code.offsets, np.int32).reshape(-1, 2).T
                    ids.append(code.ids)
                    starts.append(start)
                    ends.append(end)
                    masks.append(mask_tokens(start, end, [s for s, (role, _) in zip(span, turn, strict=True) if role == learn]))
                ints = pa.list_(pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, pa.string()), pa.array(ids, ints), pa.array(starts, ints),
                     pa.array(ends, ints), pa.array(masks, pa.list_(pa.bool_()))],
                    ["conv_id", "formatted", "token_ids", "token_starts", "token_ends", "loss_mask"])
    return rows


def format_conversations(conversations: DataFrame, learn: str = "assistant", tokenizer_path: str | None = None) -> DataFrame:
    """One row per conversation: conv_id, formatted, token_ids, token_starts, token_ends (the
    characters that each token covers) and loss_mask (true for the text of ``learn`` turns).

    Takes columns conv_id, turn, role and text. Turns go by number, nulls first, and those
    with one number by role and text; repeated rows are repeated turns. A null role or text is
    empty. Rows without a conv_id make up one conversation. An empty table gives an empty
    result. A conversation is one training example, so one task holds all of its turns.
    """
    turn = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    grouped = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")) \
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")) \
        .mapInArrow(_format(learn, tokenizer_path), "conv_id long, formatted string, token_ids array<int>, "
                    "token_starts array<int>, token_ends array<int>, loss_mask array<boolean>")


def _digest(batches):
    import hashlib

    for batch in batches:
        out = []
        ids, texts, *tokens = batch.columns
        for i, (conv_id, formatted) in enumerate(zip(ids.to_pylist(), texts.to_pylist(), strict=True)):
            turns = parse(formatted)
            learned = text_under_mask(formatted, *(c[i].values.to_numpy(zero_copy_only=False) for c in tokens))
            out.append({
                "conv_id": conv_id, "n_turns": len(turns),
                "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                "formatted_chars": len(formatted)})
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns, and text under the loss mask, as digests."""
    return formatted.select("conv_id", "formatted", "token_starts", "token_ends", "loss_mask").mapInArrow(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
