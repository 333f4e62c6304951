"""Reading dumps and plain logs, and what is built on them, against plain Python."""

import re
from collections import defaultdict
from xml.etree import ElementTree

import duckdb
import pytest

from tessera.plans import wiki
from tessera.sources.files import read_plain_access_log


def page(title, text="x"):
    return f"<page><title>{title}</title><revision><text>{text}</text></revision></page>"


def test_pages_need_one_well_formed_page_element(spark):
    records = {  # made-up records
        1: '<page xmlns="http://example.org/a"><title>A &amp; B</title><revision><text> t\n</text></revision></page>',
        2: "\n" + page("blank before"),
        3: '<?xml version="1.0"?>' + page("declared") + "\n",
        4: ' <?xml version="1.0"?>' + page("blank before the declaration"),
        5: page("cut")[:-3], 6: page("two") + page("roots"), 7: "<pages>" + page("inner") + "</pages>",
        8: "<page><title>no text</title></page>", 9: "<page><title/><text/></page>", 10: "", 11: None,
    }
    got = {r.page_id: (r.title, r.text) for r in wiki.parse_pages(spark.createDataFrame(list(records.items()), "page_id long, page_xml string")).collect()}
    assert got == {1: ("A & B", " t\n"), 2: ("blank before", "x"), 3: ("declared", "x"), 9: ("", "")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dump_ingest_and_split_files(spark, data_root, folder):
    rows = duckdb.sql(f"SELECT page_xml FROM '{data_root}/{folder}/wiki_pages.parquet' ORDER BY page_id").fetchall()
    want = []
    for record in re.findall("<page>.*?</page>", "\n".join(xml for (xml,) in rows), re.DOTALL):
        try:
            root = ElementTree.fromstring(record)
        except ElementTree.ParseError:
            continue
        if root.find(".//title") is not None and root.find(".//text") is not None:
            want.append((root.find(".//title").text or "", root.find(".//text").text or ""))
    limit = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(limit)
    try:
        spark.conf.set(limit, "20000")  # many tasks share the file
        assert sorted(map(tuple, wiki.wiki_dump_ingest(spark, f"{data_root}/{folder}").collect())) == sorted(want)
    finally:
        spark.conf.set(limit, before)


def test_plain_log_lines(spark, tmp_path):
    good = ['1,d,t,/a,200,5', '-,-,-,-,-,-', '2, d ,"t",/a,b,,c,404,-', '3,d,t,,-1,0', '4,d\r,t,\\"é,0007,9223372036854775807']
    bad = ["", "1,2,3,4,5", "x,d,t,/a,200,5", "1,d,t,/a, 200,5", "1,d,t,/a,2147483648,5", ",d,t,/a,1,1", "1,d,t,/a,1,+1", "1,d,t,/a,1.0,1"]
    (tmp_path / "log").write_bytes("\n".join(good + bad).encode() + b"\n")
    requests, damaged = read_plain_access_log(spark, str(tmp_path / "log"))
    assert sorted(map(tuple, requests.collect()), key=str) == sorted([
        (1, "d", "t", "/a", 200, 5), (None,) * 6, (2, " d ", '"t"', "/a,b,,c", 404, None), (3, "d", "t", "", -1, 0),
        (4, "d\r", "t", '\\"é', 7, 9223372036854775807)], key=str)
    assert sorted(r.line for r in damaged.collect()) == sorted(bad)


def test_search_index(spark, sf01):
    pages = wiki.parse_pages(spark.read.parquet(f"{sf01}/wiki_pages.parquet"))
    ranks = {r.title: r.rank for r in wiki.wiki_pagerank(spark, sf01).collect()}
    held = defaultdict(set)
    for r in pages.collect():
        title = r.title.strip("".join(map(chr, range(33)))).replace(" ", "_")
        for word in re.findall(r"[^\W_]+", r.title + " " + r.text):
            held[word.lower()].add(title)
    want = {(word, i + 1, title) for word, titles in held.items()
            for i, title in enumerate(sorted(titles, key=lambda t: (-round(ranks[t], 12), t))[:10])}
    got = wiki.wiki_search_index(spark, sf01).collect()
    assert {(r.word, r.place, r.title) for r in got} == want and len(got) == len(want)
    assert all(r["rank"] == pytest.approx(ranks[r.title]) for r in got)
