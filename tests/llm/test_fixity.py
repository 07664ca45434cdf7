"""Damage planted in a replica for the test is found, and nothing else."""

import numpy as np

from tokenledger.llm import fixity


def test_audit(spark, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BYTES", 500)
    monkeypatch.setattr(fixity, "FANOUT", 3)
    rng, rows = np.random.default_rng(1), []
    for file in ("a", "b", None, "same"):
        at = 0
        for _ in range(200):
            rows.append((file, at, rng.bytes(int(rng.integers(1, 90)))))
            at += len(rows[-1][2])
    other = list(rows)
    other[5] = (*rows[5][:2], b"changed")
    other[450] = (*rows[450][:2], None)
    gone = other.pop(300)
    other.append(("new", 0, b"extra"))
    frame = lambda x: spark.createDataFrame(x, "file string, offset long, record binary")
    got = {(r.file, r.offset, r.problem) for r in fixity.audit_replicas(frame(rows), frame(other)).collect()}
    assert got == {("a", rows[5][1], "changed"), (None, rows[450][1], "changed"), (*gone[:2], "missing"), ("new", 0, "extra")}
    assert fixity.audit_replicas(frame(rows), frame(rows[::-1])).count() == 0
    assert fixity.audit_replicas(frame([]), frame([])).count() == 0
    assert fixity.audit_replicas(frame([]), frame(rows)).count() == len(rows)


def in_a_row(files):
    """Records of each file one after another."""
    rows = []
    for file, records in files.items():
        at = 0
        for r in records:
            rows.append((file, at, r))
            at += len(r)
    return rows


def test_alignment(spark, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BYTES", 500)
    monkeypatch.setattr(fixity, "FANOUT", 3)
    rng = np.random.default_rng(2)
    files = {f: [rng.bytes(int(rng.integers(8, 90))) for _ in range(200)] for f in ("cut", "longer", "added", "swapped", "repeated", "gone")}
    files["repeated"] = [b"the same record"] * 200
    other = {f: list(r) for f, r in files.items() if f != "gone"}
    del other["cut"][5]
    other["cut"][100] += b"!"
    other["longer"][7] += b"!"
    other["added"].insert(9, b"new")
    other["swapped"][3:5] = other["swapped"][4:2:-1]
    del other["repeated"][0]
    start = {f: [r[1] for r in in_a_row({f: x})] for f, x in files.items()}
    want = [("cut", start["cut"][5], "missing"), ("cut", start["cut"][101], "changed"), ("longer", start["longer"][7], "changed"),
            ("added", start["added"][9], "extra"), ("swapped", start["swapped"][3], "moved"), ("swapped", start["swapped"][4], "moved"),
            ("repeated", start["repeated"][199], "missing"), *[("gone", at, "missing") for at in start["gone"]]]
    frame = lambda x: spark.createDataFrame(in_a_row(x), "file string, offset long, record binary")
    got = [(r.file, r.offset, r.problem) for r in fixity.audit_replicas(frame(files), frame(other)).collect()]
    assert sorted(got) == sorted(want)


def test_page_records(spark):
    pages = [(1, "http://a", "<p>é</p>"), (1, "http://a", "<p>é</p>"), (700, None, None), (None, "http://b", "x"), (2, "http://c", "")]
    records = fixity.page_records(spark.createDataFrame(pages, "page_id long, url string, html string"), "2026-03-02T00:00:00Z")
    rows = records.collect()
    assert sorted(r.file for r in rows) == ["archive-0.warc"] * 3 + ["archive-1.warc", "archive-unnumbered.warc"]
    for r in rows:
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert int(fields[b"Content-Length"]) == len(body) - 4 and body.endswith(b"\r\n\r\n")
        assert len(fields[b"WARC-Record-ID"]) == len("<urn:uuid:>") + 36 and fields[b"WARC-Date"] == b"2026-03-02T00:00:00Z"
    leaves = fixity.hash_in_order(records, "page_id").where("file = 'archive-0.warc'").orderBy("offset").collect()
    assert [r.offset for r in leaves] == [0, leaves[0].length, leaves[0].length * 2]
