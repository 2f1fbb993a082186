"""Archives, site lists and the secret scan on made-up rows."""

import datetime as dt
import gzip
import hashlib

from cabcast.llm import archives, secret_scan, url_lists
from cabcast.session import new_run_dir


def test_both_arc_versions_are_cut_by_declared_length():
    # Made-up archive records.
    body = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\nhttp://fake 1 2 3 4\n<html>"
    first = b"1 0 x\nURL IP-address Archive-date Content-type Archive-length\n"
    v1 = b"filedesc://a 0.0.0.0 20250101000000 text/plain %d\n%s\nhttp://a/ 1.2.3.4 20250102030405 text/html %d\n%s\n" % (len(first), first, len(body), body)
    second = b"2 0 x\n"
    v2 = b"filedesc://a 0.0.0.0 20250101000000 text/plain %d\n%s\nhttp://b/ 1.2.3.4 20250102030405 text/html 200 - - 99 a.arc 3\nabc\n" % (len(second), second)
    (a,), (b,) = list(archives.arc_records(v1)), list(archives.arc_records(gzip.compress(v2)))
    assert a["payload"] == b"http://fake 1 2 3 4\n<html>" and a["head"].endswith(b"\r\n\r\n")
    assert (b["url"], b["status"], b["payload"]) == ("http://b/", "200", b"abc")


def test_equal_payloads_become_revisits(spark):
    arc, warc = new_run_dir(spark, "test-arc"), new_run_dir(spark, "test-warc")
    # Made-up pages; the second repeats the first, the third holds a line like a record's.
    pages = [("http://a/", "20250101000000", "same é"), ("http://b/", "20250301000000", "same é"), ("http://c/", "20250201000000", "WARC/1.0\r\n\r\n\n"), ("http://d/", "20250201000000", "")]
    version = "1 0 x\n"
    rows = [f"filedesc://x 0.0.0.0 20250101000000 text/plain {len(version)}\n{version}"]
    rows += [f"{url} 1.2.3.4 {date} text/html {len(text.encode())}\n{text}" for url, date, text in pages]
    spark.createDataFrame([(r,) for r in rows], "value string").coalesce(1).write.text(arc)
    archives.convert_arc(spark, arc, warc)
    found = {r.url: r for r in archives.read_warc(spark, warc).collect()}
    assert {u: r.type for u, r in found.items()} == {"http://a/": "revisit", "http://b/": "response", "http://c/": "response", "http://d/": "response"}
    assert found["http://a/"].refers_to == found["http://b/"].record_id
    assert [found[u].payload_bytes for u, _, _ in pages] == [len(t.encode()) for _, _, t in pages]
    assert all(found[u].digest == archives.payload_digest(t.encode()) for u, _, t in pages)
    assert found["http://b/"].date == "2025-03-01T00:00:00Z"


def test_captures_meet_the_entries_of_their_time(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    changes = [("l", "Bad.example", day(5), "spam"), ("l", "bad.example", day(10), None), ("l", "bad.example", day(20), "bets"), ("m", "sub.bad.example", day(1), "ads"), ("l", None, day(1), "x")]
    changes = spark.createDataFrame(changes, "list_name string, site string, changed_at timestamp, category string")
    captures = [(1, "http://bad.example/x", day(4)), (2, "https://u@www.BAD.example:80", day(5)), (3, "http://bad.example", day(10)), (4, "http://a.sub.bad.example?q", day(25)), (5, None, day(6)), (6, "http://notbad.example", day(6)), (7, "http://bad.example", None)]
    captures = spark.createDataFrame(captures, "page_id int, url string, fetched_at timestamp")
    found = {r.page_id: r.categories for r in url_lists.judged_captures(captures, changes).collect()}
    assert found == {1: [], 2: ["spam"], 3: [], 4: ["ads", "bets"], 5: [], 6: [], 7: []}


def test_the_forest_tells_credentials_from_other_runs(spark):
    # Made-up hexadecimal strings, none of them a real credential.
    fake = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    texts = [(i, f'the token = "{fake(i)}" and', "a") if i % 2 else (i, f"see commit {fake(i)} and", "a") for i in range(120)]
    docs = spark.createDataFrame([*texts, (None, None, None)], "doc_id int, text string, source string")
    found = secret_scan.findings(docs)
    train = found.where("doc_id < 80").selectExpr("*", "doc_id % 2 as secret")
    held_out = docs.where("doc_id >= 80 or doc_id is null")
    secrets = secret_scan.find_secrets(held_out, secret_scan.train_forest(train))
    assert {r.doc_id for r in secrets.collect()} == set(range(81, 120, 2))


def test_short_assigned_values_are_judged_too(spark):
    # Made-up passwords, none of them a real credential.
    values = {'password = "Tr0ub4&x"': "Tr0ub4&x", "PWD: a1!b2?c3%d4$e5*f6, and": "a1!b2?c3%d4$e5*f6", "Passwd=x9#kk2Lq;User=me": "x9#kk2Lq", "{'password': 'two w0rds'}": "two w0rds"}
    docs = spark.createDataFrame([*((i, t, "a") for i, t in enumerate(values)), (9, 'colour = "Tr0ub4&x"', "a")], "doc_id int, text string, source string")
    found = secret_scan.findings(docs).collect()
    assert {(r.doc_id, r.finding) for r in found if "=" not in r.finding} == set(enumerate(values.values()))
    assert all(list(values)[r.doc_id][r.start :].startswith(r.finding) for r in found)
    fake = lambda i: hashlib.sha1(str(i).encode()).hexdigest()[: 8 + i % 8].replace("a", "!")
    texts = [(i, f'password = "{fake(i)}" and' if i % 2 else f'commit: "{fake(i)}" and', "a") for i in range(120)]
    docs = spark.createDataFrame(texts, "doc_id int, text string, source string")
    forest = secret_scan.train_forest(secret_scan.findings(docs.where("doc_id < 80")).selectExpr("*", "doc_id % 2 as secret"))
    assert {r.doc_id for r in secret_scan.find_secrets(docs.where("doc_id >= 80"), forest).collect()} == set(range(81, 120, 2))
