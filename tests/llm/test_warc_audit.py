import random
import uuid

from tallyho.llm.warc_audit import audit_copies, read_archive, record_ends, write_archive

FILES = "file string, content binary"


def test_finds_each_damaged_record(spark, tmp_path):
    rng = random.Random(9)
    # made up for this test: blocks that look like the ends and heads of records
    pages = [(i, f"http://x/{i} \r\n", rng.choice(["\r\n\r\n", "é", "", "WARC/1.1\r\nContent-Length: 5\r\n\r\n"]) * rng.randrange(50), 1)
             for i in range(1500)] + [(None, None, None, 1), (3, "a", "b", 1)]
    path = f"{tmp_path}/{uuid.uuid4().hex}"
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string, value int").repartition(3), path, "2026-01-31T12:00:00Z", 400)
    files = {r.file: bytes(r.content) for r in read_archive(spark, path).collect()}
    assert len(files) >= 5
    assert sum(len(record_ends(c)) for c in files.values()) == len(pages)
    assert all(record_ends(c)[-1] == len(c) for c in files.values())

    # made up for this test: damaged bytes, a cut file, a longer file, a missing and an added one
    copy, expected, names = dict(files), set(), sorted(files)
    for name in names[:2]:
        ends, content = record_ends(files[name]), bytearray(files[name])
        for k in rng.sample(range(len(ends)), 7):
            start = ends[k - 1] if k else 0
            content[rng.randrange(start, ends[k])] ^= 1
            expected.add((name, start, ends[k]))
        copy[name] = bytes(content)
    ends = record_ends(files[names[2]])
    copy[names[2]] = files[names[2]][:-1]
    expected.add((names[2], ends[-2], ends[-1]))
    copy[names[3]] += b"more"
    expected.add((names[3], len(files[names[3]]), len(files[names[3]]) + 4))
    del copy[names[4]]
    ends = record_ends(files[names[4]])
    expected |= {(names[4], a, b) for a, b in zip([0, *ends], ends, strict=False)}
    copy["added"] = b"new"
    expected.add(("added", 0, 3))
    rows = audit_copies(spark.createDataFrame(list(files.items()), FILES), spark.createDataFrame(list(copy.items()), FILES)).collect()
    assert {(r.file, r.start, r.end) for r in rows} == expected
    assert len(rows) == len(expected)
    assert all(r.first_intact for r in rows)


def test_equal_and_empty_copies(spark):
    files = spark.createDataFrame([("a", b"no record"), ("b", b""), ("c", None)], FILES)
    assert audit_copies(files, files).count() == 0
    assert audit_copies(files.where("false"), files.where("false")).count() == 0
