import gzip
import hashlib
import random

from tessera.llm.web_archive import read_archives, write_archives


def test_round_trip(spark, tmp_path):
    rng = random.Random(6)
    pages = [(i, f"http://site/{i}", "".join(rng.choice("ab é\r\n<>日") for _ in range(rng.choice([0, 5, 99, 3000, 90_000]))), 1) for i in range(60)]
    pages += [(100 + i, None, pages[i][2], 1) for i in range(20)]
    pages += [(200, "", None, None), (201, "a b", "WARC/1.1\r\n\r\n" * 20, 1), (201, "a b", "WARC/1.1\r\n\r\n" * 20, 1), (None, "u", "x", 1)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, digest int"), str(tmp_path / "warc"))
    got = read_archives(spark, str(tmp_path / "warc")).collect()
    want = []
    payloads = [(p, (h or "").encode()) for p, _, h, _ in pages if p is not None]
    for page, payload in payloads:
        first = min(p for p, other in payloads if other == payload) if len(payload) >= 100 else page
        revisit = first < page
        want.append((page, "revisit" if revisit else "response", first if revisit else -1, len(payload), hashlib.sha256(payload).hexdigest(), None if revisit else payload))
    key = lambda r: (r[0], r[1])
    assert sorted([(r.page_id, r.record_type, -1 if r.refers_to is None else r.refers_to, r.payload_bytes, r.payload_digest,
                    None if r.payload is None else bytes(r.payload)) for r in got], key=key) == sorted(want, key=key)


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "warc"))
    assert read_archives(spark, str(tmp_path / "warc")).collect() == []


def test_archives_with_a_member_for_each_record(spark, tmp_path):
    # A made-up archive as crawlers write them: other ids, other kinds of records, plain and chunked bodies.
    def record(kind, number, block, more=""):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{number}>\r\nwarc-target-uri: http://a/{number}\r\n{more}Content-Length: {len(block)}\r\n\r\n"
        return gzip.compress(head.encode() + block + b"\r\n\r\n")

    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n"
    (tmp_path / "a.warc.gz").write_bytes(
        record("warcinfo", 0, b"software: x") + record("response", 1, http + b"\r\n<p>one") + record("request", 2, b"GET / HTTP/1.1\r\n\r\n")
        + record("response", 3, http + b"Transfer-Encoding: chunked\r\n\r\n3\r\ntwo\r\n0\r\n\r\n")
        + record("revisit", 4, http + b"\r\n", "WARC-Refers-To: <urn:uuid:1>\r\nWARC-Payload-Digest: sha1:ABC\r\n"))
    got = {r.record_id: r for r in read_archives(spark, str(tmp_path)).collect()}
    assert {name: (r.url, r.record_type, r.payload and bytes(r.payload)) for name, r in got.items()} == {
        "urn:uuid:1": ("http://a/1", "response", b"<p>one"), "urn:uuid:3": ("http://a/3", "response", b"two"), "urn:uuid:4": ("http://a/4", "revisit", None)}
    assert {r.page_id for r in got.values()} == {None} and got["urn:uuid:4"].payload_digest == "sha1:ABC"
