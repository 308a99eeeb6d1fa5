"""Document quality by weak supervision.

Each rule votes for or against a text or abstains. Expectation-maximisation over the vote
patterns of the documents that pass a plain base rule estimates how often each rule is right,
without any labels, and the posterior probability of good quality takes the place of "every
rule must pass".
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.scratch import Scratch
from tallyho.llm.words import mix, rolling, span_hash, text_blocks, window_hash, words_of

WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_upper", "n_letters", "n_echo_words", "n_marked_words"]
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARKS = np.isin(np.arange(256), list(b"!?.,;:#*$%&|<>"))

# rule: (share, votes against above, votes for up to, least words or lines to vote at all)
RULES: dict[str, tuple[str, str, float, float, str, int]] = {
    "symbols": ("n_symbols", "n_words", 0.10, 0.03, "n_words", 1),
    "capitals": ("n_upper", "n_letters", 0.60, 0.20, "n_letters", 20),
    "repeated windows": ("n_repeat_words", "n_words", 0.30, 0.05, "n_words", 20),
    "echoed words": ("n_echo_words", "n_words", 0.20, 0.05, "n_words", 10),
    "marked words": ("n_marked_words", "n_words", 0.50, 0.30, "n_words", 10),
    "repeated lines": ("n_dup_lines", "n_lines", 0.30, 0.10, "n_lines", 4),
}


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags each row has, given the rows' bounds."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _again(keys: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    _, where, times = np.unique(keys, return_inverse=True, return_counts=True)
    return times[where] > 1


def count_features(texts) -> dict[str, np.ndarray]:
    """The counts named in COUNTS for each text of a block."""
    data, bounds, rows = texts.data, texts.bounds, len(texts)
    words = words_of(texts, fold_case=False)
    row = np.repeat(np.arange(rows), np.diff(words.splits))
    salt = mix(np.arange(1, rows + 1, dtype=np.uint64))
    out = {"n_words": np.diff(words.splits)}
    starts_character = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    chars = starts_character[words.end] - starts_character[words.start]
    out["word_chars"] = np.bincount(row, chars, rows).astype(np.int64)
    out["n_symbols"] = _sums(_SYMBOLS[data], bounds)

    # lines: from each row's start or the byte after a line feed to the next such place
    feeds = np.flatnonzero(data == 10)
    line_row = np.concatenate([np.arange(rows), np.searchsorted(bounds, feeds, side="right") - 1])
    start = np.concatenate([bounds[:-1], feeds + 1])
    order = np.lexsort((start, line_row))
    start, line_row = start[order], line_row[order]
    end = np.append(start[1:] - 1, bounds[-1])
    last = np.append(line_row[1:] != line_row[:-1], True)
    end[last] = bounds[line_row[last] + 1]
    first_word = np.searchsorted(words.start, start)
    has_word = np.append(words.start, len(data))[first_word] < end
    start, end, line_row = start[has_word], end[has_word], line_row[has_word]
    lines = mix(span_hash(rolling(data.astype(np.uint64) + np.uint64(1)), start, end) ^ salt[line_row])
    first = np.unique(lines, return_index=True)[1]
    out["n_lines"] = np.bincount(line_row, minlength=rows)
    out["n_dup_lines"] = out["n_lines"] - np.bincount(line_row[first], minlength=rows)

    repeated = np.zeros(len(row) + 1, np.int64)
    windows = window_hash(words.hash, WINDOW)
    if len(windows):
        place = np.flatnonzero(row[:len(windows)] == row[WINDOW - 1:])
        place = place[_again(mix(windows[place] ^ salt[row[place]]))]
        np.add.at(repeated, place, 1)
        np.add.at(repeated, place + WINDOW, -1)
    out["n_repeat_words"] = np.bincount(row, np.cumsum(repeated[:-1]) > 0, rows).astype(np.int64)

    upper = (data >= 65) & (data <= 90)
    out["n_upper"] = _sums(upper, bounds)
    out["n_letters"] = out["n_upper"] + _sums((data >= 97) & (data <= 122), bounds)
    echo = np.zeros(len(row), bool)
    echo[1:] = (words.hash[1:] == words.hash[:-1]) & (row[1:] == row[:-1])
    out["n_echo_words"] = np.bincount(row, echo, rows).astype(np.int64)
    marked = _MARKS[data[words.end - 1]] if len(row) else echo
    out["n_marked_words"] = np.bincount(row, marked, rows).astype(np.int64)
    return out


def _features(batches):
    for batch in batches:
        for texts in text_blocks(batch.column(1)):
            counts = count_features(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, len(texts)),
                 *(pa.array(np.asarray(counts[c], np.int64)) for c in COUNTS)], ["doc_id", *COUNTS])


def _vote(part: str, whole: str, against: float, good: float, size: str, least: int) -> Column:
    """2: for, 0: against, 1: abstains."""
    share = F.col(part) / F.col(whole)
    return F.when((F.col(size) < least) | (F.col(whole) == 0), 1).when(share > against, 0).when(share <= good, 2).otherwise(1)


def learn_accuracies(votes: np.ndarray, times: np.ndarray, steps: int = 200) -> tuple[float, np.ndarray]:
    """Expectation-maximisation for two hidden classes.

    votes: one row per vote pattern, one column per rule, values 0, 1, 2; times: documents
    with each pattern. Returns the share of good documents and, for each rule, how often it
    is right about bad and about good documents when it votes. An abstention tells nothing.
    It starts from the majority of each pattern's votes, and no rule counts as worse than a
    coin, so the good class is the one that most rules vote for.
    """
    balance = (votes == 2).sum(axis=1) - (votes == 0).sum(axis=1)
    good = np.where(balance > 0, 0.9, np.where(balance < 0, 0.1, 0.5))
    for _ in range(steps):
        share = (times @ good + 1) / (times.sum() + 2)
        right = np.stack([(times * p) @ (votes == v) + 0.9 for p, v in ((1 - good, 0), (good, 2))], axis=1)
        wrong = np.stack([(times * p) @ (votes == v) + 0.1 for p, v in ((1 - good, 2), (good, 0))], axis=1)
        accuracy = np.maximum(right / (right + wrong), 0.5)
        new = 1 / (1 + np.exp(-np.log(share / (1 - share)) - evidence(accuracy)[np.arange(votes.shape[1]), votes].sum(axis=1)))
        if np.abs(new - good).max(initial=0) < 1e-9:
            break
        good = new
    return share, accuracy


def evidence(accuracy: np.ndarray) -> np.ndarray:
    """Log odds that each rule's vote (0: against, 1: none, 2: for) adds for a good text."""
    bad, good = accuracy[:, 0], accuracy[:, 1]
    return np.stack([np.log((1 - good) / bad), np.zeros(len(bad)), np.log(good / (1 - bad))], axis=1)


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  least_words: int = 20, most_repeated: int = 30, threshold: float = 0.5) -> DataFrame:
    """Counts, votes' posterior and verdict for every document.

    Returns doc_id, the counts of COUNTS, base_failed (fewer than ``least_words`` words, or
    over ``most_repeated`` percent of them in 8-word windows that the text repeats), quality
    (posterior probability of being good) and kept (not base_failed, and quality of at least
    ``threshold``). Words are runs without ASCII white space, compared exactly. A null or
    empty text has no words. Rows that repeat, or lack an id, are scored like all others. An
    empty table gives an empty result.

    Texts are read once. Only the number of documents for each pattern of votes, at most
    3 ** len(RULES) rows, goes to the driver.
    """
    scratch = Scratch(docs.sparkSession, "quality-rules")
    counted = scratch.store(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
                            .mapInArrow(_features, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)))
    votes = {f"v{i}": _vote(*rule) for i, rule in enumerate(RULES.values())}
    # with documents that fail the base rule, the two classes learned would be those that pass it
    # and those that fail, and other faults would no longer count
    base_failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    voted = counted.withColumns(votes).withColumn("base_failed", base_failed)
    patterns = voted.where("not base_failed").groupBy(*votes).count().collect()
    table = np.array([tuple(r) for r in patterns], np.int64).reshape(-1, len(RULES) + 1)
    share, accuracy = learn_accuracies(table[:, :-1], table[:, -1])
    log_odds = F.lit(float(np.log(share / (1 - share))))
    for name, (against, _, good) in zip(votes, evidence(accuracy).tolist(), strict=True):
        log_odds = log_odds + F.when(F.col(name) == 0, against).when(F.col(name) == 2, good).otherwise(0.0)
    return voted.withColumn("quality", 1 / (1 + F.exp(-log_odds))) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)).drop(*votes)
