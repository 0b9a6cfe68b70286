"""Web and source-file operators on small rows made up for the tests."""

import gzip
import hashlib

import pytest

from reachflow.llm import licenses, url_filter, warc

URLS = [
    "http://WWW.Example.com/en/x?q=/es/", "https://example.com/en/", "https://a.b.net/es/1", "http://b.net", "b.net/es/", None, "",
    "http://bad.org/x", "ftp://bad.org:8080/x#y", "http://notexample.com/en/", "http://example.com?x", "x://",
]


def test_longest_rule_or_block_list_decides(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id bigint, url string, host string")
    rules = spark.createDataFrame(
        [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")],
        "rule string, action string",
    )
    blocked = spark.createDataFrame([("bad.org",), (None,)], "host string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.url_verdicts(pages, rules, blocked).collect()}
    none = (None, "allow")
    assert [found[i] for i in range(len(URLS))] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("net/es/", "block"), none, none, none, none,
        (None, "block"), none, ("com/", "allow"), none, none,
    ]
    empty = url_filter.url_verdicts(pages, rules.limit(0), blocked.limit(0))
    assert {r.verdict for r in empty.collect()} == {"allow"}


@pytest.mark.parametrize("most, shares", [(2**22, 1), (300, 3)])
def test_cascade_is_exact_for_all_its_keys(spark, monkeypatch, most, shares):
    monkeypatch.setattr(url_filter, "MAX_KEYS", most)
    keys = spark.range(5000).selectExpr("string(id) key")
    cascade = url_filter.filter_cascade(keys, keys.where("key % 7 = 0"))
    assert len(cascade.shares) == shares and all(len(filters) > 1 for filters in cascade.shares)
    assert keys.where(cascade.holds(keys["key"]) != (keys["key"] % 7 == 0)).count() == 0


def test_rows_before_a_join_are_all_that_match_and_few_others(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_KEYS", 40)
    rows = spark.range(5000).withColumnRenamed("id", "place")
    keys = spark.range(0, 5000, 50).withColumnRenamed("id", "key")
    found = {r.place for r in url_filter.rows_that_may_match(rows, "place", keys).collect()}
    assert found >= set(range(0, 5000, 50)) and len(found) < 400
    assert url_filter.rows_that_may_match(rows, "place", keys.limit(0)).count() == 0


def test_archives_return_every_payload(spark):
    long = "é\r\n\r\nWARC/1.1\r\n" * 200
    texts = ["", None, "short", "short", long, long, long, "x" * 3_000_000]
    pages = spark.createDataFrame([(i, f"http://h/{i}\n", t) for i, t in enumerate(texts)], "page_id bigint, url string, html string")
    found = {r.page_id: r for r in warc.archived_pages(pages).collect()}
    for i, text in enumerate(texts):
        payload, row = (text or "").encode(), found[i]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 6) if i in (4, 5) else ("response", None))
        assert row.payload is None if i in (4, 5) else bytes(row.payload) == payload
    assert warc.archived_pages(pages.limit(0)).count() == 0


def test_inflated_pieces_are_bounded():
    texts = [bytes(60_000_000), b"", b"x" * 70_000, bytes(warc.CHUNK)]
    packed = b"".join(gzip.compress(text) for text in texts)
    pieces = list(warc.inflated(packed[at : at + 50_000] for at in range(0, len(packed), 50_000)))
    assert max(map(len, pieces)) <= warc.CHUNK and b"".join(pieces) == b"".join(texts)


def test_names_of_file_columns_meet_none_of_the_scan(spark):
    names = ["found", "below", "own", "directory", "inherited", "file", "row"]
    files = spark.createDataFrame([("a/LICENSE", "Released under the MIT License.", *names), ("a/b.c", None, *names)], ["path", "text", *names])
    rows = licenses.scan_licenses(files).collect()
    assert [r.license for r in rows] == ["MIT", "MIT"] and all([r[name] for name in names] == names for r in rows)


def test_a_cut_archive_fails():
    with pytest.raises(ValueError, match="ends within a record"):
        list(warc.split_records([b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc"]))


def test_files_without_a_notice_inherit_from_the_nearest_directory(spark):
    files = [
        ("r/LICENSE", "Released under the MIT License."), ("r/a/COPYING", "Licensed under the Apache License, Version 2.0."),
        ("r/a/b/x.py", "code"), ("r/c/y.py", None), ("r/a/z.py", "text\nLicensed under CC BY-NC 4.0.\nmore"), ("s/x", "licensed premises"),
        (None, ""), ("LICENSES", None),
    ]
    found = {r.path: (r.license, r.license_from) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "r/LICENSE": ("MIT", "notice"), "r/a/COPYING": ("Apache-2.0", "notice"), "r/a/b/x.py": ("Apache-2.0", "r/a"),
        "r/c/y.py": ("MIT", "r"), "r/a/z.py": ("CC-BY-NC-4.0", "notice"), "s/x": (None, None), None: (None, None), "LICENSES": (None, None),
    }


def test_identifiers_and_whole_licence_texts_are_found(spark):
    texts = dict(licenses.licence_texts())
    header = "#!/bin/sh\n\n# Copyright (c) 2020 A. Writer\n#\n" + "".join(f"# {line}\n" for line in texts["MIT"].splitlines())
    files = [
        ("a/x.c", "/* SPDX-License-Identifier: MIT */\nint x;"), ("a/y.rs", "// SPDX-License-Identifier: Apache-2.0 OR MIT\n"),
        ("b/LICENSE", "Copyright (c) 2020 A. Writer\n\n" + texts["BSD-3-Clause"]), ("b/x.py", "code"), ("b/y.sh", header + "\necho"),
        ("c/z.c", "/*\n" + texts["BSD-2-Clause"] + "*/\nint z;"), ("d/COPYING", texts["GPL-3.0"]),
        ("e/LICENSE", "No warranty is given for the use of the software, and the user of it has to bear all of the cost."),
    ]
    found = {r.path: r.license for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "a/x.c": "MIT", "a/y.rs": "Apache-2.0 OR MIT", "b/LICENSE": "BSD-3-Clause", "b/x.py": "BSD-3-Clause", "b/y.sh": "MIT",
        "c/z.c": "BSD-2-Clause", "d/COPYING": "GPL-3.0", "e/LICENSE": None,
    }
