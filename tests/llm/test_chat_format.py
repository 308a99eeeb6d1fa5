import hashlib
import random

from tallyho.llm.chat_format import digest_formatted, escape, format_conversations, parse, render, unescape

# made up for this test: pieces of the template, escapes, blanks and characters of several bytes
PIECES = ["\\", "<", "<turn>", "</turn>", "<text>", "<|endoftext|>", "<\\turn>", "\n", "  ", " a", "é", "🙂", "!", "12", "\0", "e\u0301"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip():
    rng = random.Random(3)
    for _ in range(3000):
        text, role = ("".join(rng.choices(PIECES, k=rng.randrange(9))) for _ in range(2))
        assert unescape(escape(text)) == text
        assert not any(mark in escape(text) for mark in ("<turn>", "</turn>", "<text>", "<|endoftext|>"))
        assert parse(render([(role, text), ("b", role)])[0]) == [(role, text), ("b", role)]


def test_mask_covers_what_the_assistant_says(spark):
    rng = random.Random(4)
    rows, expected = [], {}
    for conv in range(300):
        turns = [(rng.choice(["user", "assistant", None, "system"]),
                  rng.choice([None, "", "".join(rng.choices(PIECES, k=30))])) for _ in range(rng.randrange(1, 7))]
        rows += [(conv, i, role, text, 0) for i, (role, text) in enumerate(turns)]
        learned = "".join(t or "" for r, t in turns if r == "assistant")
        expected[conv] = (len(turns), sha("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)), len(learned), sha(learned))
    rng.shuffle(rows)
    # made up for this test: one very long turn, no conv_id, and a repeated row
    rows += [(None, 1, "assistant", "x y" * 100_000, 0)] * 2
    expected[None] = (2, sha(("assistant\n" + "x y" * 100_000 + "\n") * 2), 600_000, sha("x y" * 200_000))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    got = {r.conv_id: tuple(r)[1:5] for r in digest_formatted(format_conversations(table)).collect()}
    assert got == expected
    assert format_conversations(table.where("false")).count() == 0
