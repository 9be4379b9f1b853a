import gzip
import hashlib
import random

from forumops.llm import warc

DATE = "2020-02-02T00:00:00Z"


def test_query_returns_every_page(spark, tmp_dir):
    rnd = random.Random(3)
    bodies = [None, "", "short", "short", "é😀" * 700, "é😀" * 700, "WARC/1.1\r\n\r\n0\r\n\r\n" * 900, "x" * 999, "x" * 999, "y" * 1000, "y" * 1000, "y" * 1000]
    bodies += ["".join(rnd.choices("ab\r\n<0", k=rnd.randrange(100_000))) for _ in range(20)]
    rows = [(5 * k, None if k == 3 else f"http://a.example/{k}\r\nx y", b, "extra") for k, b in enumerate(bodies)]
    spark.createDataFrame(rows, "page_id long, url string, html string, record_type string").repartition(3).write.parquet(f"{tmp_dir}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, tmp_dir).collect()}
    largest = {}
    for i, _, b, _ in rows:
        if len((b or "").encode()) >= 1000:
            largest[b] = max(i, largest.get(b, 0))
    expected = {}
    for i, _, b, _ in rows:
        raw, other = (b or "").encode(), largest.get(b, i)
        expected[i] = (len(raw), hashlib.sha1(raw).hexdigest(), "response" if other == i else "revisit", None if other == i else other)
    assert got == expected


def test_damaged_archives(spark, tmp_dir):
    """Segments over several files: complete, repeated, missing, wrong total length, cut off."""
    page = lambda n: list(warc.records(n, "http://a.example/", b"0123456789" * 50, None, DATE, 100))
    missing = [r for k, r in enumerate(page(3)) if k != 2]
    wrong = [r.replace(b"Total-Length: ", b"Total-Length: 1") for r in page(4)]
    plain = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <x:5>\r\nContent-Length: 21\r\n\r\nHTTP/1.1 200\r\n\r\nhello\r\n\r\n"
    info = b"junk\r\nWARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: zero\r\n\r\n"
    parts = page(1)[::-1] + page(2) + page(2)[1:3] + missing + wrong
    with open(f"{tmp_dir}/a.warc.gz", "wb") as file:
        file.write(b"".join(gzip.compress(r) for r in parts[::2]))
    with open(f"{tmp_dir}/b.warc", "wb") as file:
        file.write(info + b"".join(parts[1::2]) + plain + page(6)[0][:-60])
    got = {r.record_id.split(":")[-1]: r.payload and bytes(r.payload) for r in warc.read_archive(spark, tmp_dir).collect()}
    assert got == {"1": b"0123456789" * 50, "2": b"0123456789" * 50, "3": None, "4": None, "5": b"hello"}


def test_empty_table(spark, tmp_dir):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_dir}/pages.parquet")
    assert warc.archived_pages(spark, tmp_dir).collect() == []
