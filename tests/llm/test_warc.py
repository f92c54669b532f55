"""Archives: exact round trip, and recovery of all records around damaged bytes."""

import base64
import hashlib
import random

from shelfwise.llm import queries, warc


def test_round_trip(spark, tmp_path):
    rows = [(1, "http://a/ b\r\nx", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (9, "u", ""), (4, "u", "x" * 300_000),
            (5, "u", "\r\n\r\nWARC/1.1\r\n"), (7, "u", "<p>é</p>")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: tuple(r)[1:] for r in queries.archived_pages(spark, str(tmp_path)).collect()}
    same = {1: 7, 2: 7, 3: 9}
    assert found == {i: (len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
                         "revisit" if i in same else "response", same.get(i)) for i, _, h in rows}


def test_salvage_recovers_all_undamaged_records():
    rng = random.Random(2)
    payloads = [rng.randbytes(rng.randrange(2000)) for _ in range(30)]
    packed = [warc.record(str(i), None, p, None, "") for i, p in enumerate(payloads)]
    plain = [warc.unpack(p, 0)[0] for p in packed]
    for records in (packed, plain, [rng.choice(x) for x in zip(packed, plain, strict=True)]):
        # Deliberately corrupted bytes: flipped, cut and foreign ones, made up for this test.
        broken = list(records)
        broken[3] = broken[3][:-9]
        broken[10] = broken[10][:150] + b"\x00\x01" + broken[10][152:]
        broken[11] = b"noise \x1f\x8b\x08 WARC/1. noise"
        broken[29] = broken[29][:40]
        entries = list(warc.salvage(b"".join(broken)))
        good = {int(e.headers["WARC-Record-ID"][10:-1]): e.payload for e in entries if not e.problem}
        assert good == {i: p for i, p in enumerate(payloads) if i not in (3, 10, 11, 29)}
        assert [(e.start, e.end) for e in entries] == list(zip([0, *(e.end for e in entries)], [e.end for e in entries], strict=False))
        assert sum(bool(e.problem) for e in entries) == 3
        assert entries[-1].end == len(b"".join(broken))
    assert list(warc.salvage(b"")) == []


def test_pages_without_an_id_come_back(spark, tmp_path):
    from shelfwise.llm import queries

    pages = [(None, "u", "<p>one</p>"), (3, "u", "<p>one</p>"), (None, "u", None), (4, None, "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = queries.archived_pages(spark, str(tmp_path)).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in found) == [
        (0, 0, "revisit", 4), (0, 10, "revisit", 3), (3, 10, "response", None), (4, 0, "response", None)]
