"""Document and file jobs: brute force over stored documents and small built inputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerflow.jobs import documents
from ledgerflow.plans.documents import mail, templates, text, web
from ledgerflow.sources.tables import read_table


def python_paragraphs(doc_id, body):
    out, cur = [], []
    for line in body.split("\n") + [""]:
        s = line.strip()
        if s:
            cur.append(s)
        elif cur:
            t = " ".join(cur)
            out.append((doc_id, len(out) + 1, t, len(cur), len(t)))
            cur = []
    return out


def test_paragraphs_equal_python_over_all_documents(spark, tables_dir):
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text").collect()
    expected = sorted(p for d in docs if d.text is not None for p in python_paragraphs(d.doc_id, d.text))
    got = sorted(tuple(r) for r in documents.text_paragraphs(spark, tables_dir).collect())
    assert got == expected


def test_paragraphs_odd_rows(spark):
    rows = [(1, "  a \n b\n\n\n c  \n"), (2, "\n \n\t\n"), (3, None), (4, "x\r\ny\r\n\r\nz")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in text.text_paragraphs(df).collect())
    assert got == [(1, 1, "a b", 2, 3), (1, 2, "c", 1, 1), (4, 1, "x y", 2, 3), (4, 2, "z", 1, 1)]


def test_grade_matches_same_versus_any_element(spark):
    rows = [(1, [(70,), (110,)]), (2, [(90,)]), (3, [(10,)])]
    df = spark.createDataFrame(rows, "id long, grades array<struct<score:int>>")
    got = {r.id: (r.same_element, r.any_element) for r in text.grade_matches(df).collect()}
    assert got == {1: (False, True), 2: (True, True), 3: (False, False)}


def test_parse_mail_rules(spark):
    # Made-up messages for the test.
    rows = [
        (1, "From a@x.org Sat Jan  5 09:14:16 2008\nFrom: Ann <Ann@X.org>\nSubject: Hi there\n\nbody 1\nmore"),
        (2, "From b@x.org Sat Jan  5 09:14:16 2008\nFrom: b@x.org\nSubject: no gap\nbody"),
        (3, "Received: nothing\nFrom: c@x.org\n\nbody"),
        (4, "From d@x.org Sat Jan  5 09:14:16 2008\nFrom: d@x.org, e@x.org\n\nbody"),
        (5, "From f@x.org Sat Jan  5 09:14:16 2008\r\nFrom: F <f@x.org> (g@x.org)\r\n\r\nbody"),
    ]
    got = {r.id: r for r in mail.parse_mail(spark.createDataFrame(rows, "id long, raw string")).collect()}
    assert (got[1].email, got[1].subject, got[1].body, got[1].reject_reason) == ("ann@x.org", "Hi there", "body 1\nmore", None)
    assert got[2].reject_reason == "no_blank_line" and got[2].email is None
    assert got[3].reject_reason == "no_from_line"
    assert got[4].email is None and got[4].subject is None
    assert got[5].email == "f@x.org"


def test_parse_mail_dates(spark):
    cases = {
        "Sat, 5 Jan 2008 09:12:18 -0500": dt.datetime(2008, 1, 5, 14, 12, 18),
        "Sat, 5 Jan 08 09:12:18 +0700": dt.datetime(2008, 1, 5, 2, 12, 18),
        "Fri, 31 Dec 99 23:59 -0000": dt.datetime(1999, 12, 31, 23, 59, 0),
        "Mon, 1 Mar 2004 10:00:00": dt.datetime(2004, 3, 1, 10, 0, 0),
        "sometime 2008": None,
        "Sat, 31 Feb 2008 09:12:18 -0500": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "h string")
    got = {r.h: r.t for r in df.select("h", mail.parse_mail_date(F.col("h")).alias("t")).collect()}
    assert got == cases


def test_incremental_load_resumes_and_reruns_cleanly(spark):
    root = tempfile.mkdtemp(prefix="archive-")
    rows = [(i, f"u{i}@x.org", "s", "h", "b", None) for i in range(1, 7)] + [(7, None, None, None, None, "no_from_line")]
    parsed = spark.createDataFrame(rows, "id long, email string, subject string, headers string, body string, reject_reason string")
    path = os.path.join(root, "archive")
    assert mail.incremental_load(parsed.where("id <= 3"), path) == 0
    assert mail.incremental_load(parsed, path) == 3
    mail.incremental_load(parsed, path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4, 5, 6]


PAGE = """<html><table><tbody><tr><th>Name</th></tr>
<tr><td><a href="/a">Alpha</a> note</td><td>x</td><td>1,234,567</td></tr>
<tr><td>Beta</td><td>y</td><td>200,000</td></tr>
<tr><td><a href="/c">Gamma</a></td><td>z</td><td>—</td></tr>
<tr><td><a href="/d">Delta</a></td><td>w</td><td>99,000</td></tr></tbody></table></html>"""


def test_html_rows_and_gdp(spark):
    pages = spark.createDataFrame([(1, PAGE)], "page_id long, html string")
    rows = web.html_table_rows(pages, 1, [1, 3]).orderBy("row", "cell").collect()
    assert [(r.row, r.cell, r.text, r.link_text) for r in rows[:2]] == [(1, 1, "Alpha", "Alpha"), (1, 3, "1,234,567", None)]
    gdp = web.gdp_table(pages, table_index=1).collect()
    assert [(r.country, r.gdp_usd_billions) for r in gdp] == [("Alpha", 1234.57)]


def test_html_rows_without_end_tags_and_with_inner_tables(spark):
    html = ("<table><tbody><tr><td>a<td><a href=x>b</a><tr><td>c<table><tbody><tr><td>inner</table><td>d"
            "<tbody><tr><td>next</table>")
    pages = spark.createDataFrame([(1, html), (2, None)], "page_id long, html string")

    def texts(index):
        return [(r.row, r.text, r.link_text) for r in web.html_table_rows(pages, index, [1, 2]).orderBy("row", "cell").collect()]

    assert texts(1) == [(1, "a", None), (1, "b", "b"), (2, "c", None), (2, "d", None)]
    assert texts(2) == [(1, "inner", None), (1, None, None)]
    assert texts(3) == [(1, "next", None), (1, None, None)]


def test_link_frontier_rounds(spark):
    import json

    def doc(links):
        return json.dumps({"films": links, "vehicles": "not a list"})

    store = spark.createDataFrame([("u1", doc(["u2", "u3"])), ("u2", doc(["u4"])), ("u4", doc(["u5"]))],
                                  "url string, body string")
    seeds = spark.createDataFrame([("u1", 200, doc(["u2", "u3"]))], "url string, status int, body string")
    got = {r.url: (r.status, r.round_added) for r in web.link_frontier(seeds, 2, store).collect()}
    assert got == {"u1": (200, 0), "u2": (200, 1), "u3": (404, 1), "u4": (None, 2)}
    summary = web.crawl_summary(web.link_frontier(seeds, 2, store)).first()
    assert tuple(summary) == (4, 1, 2, 1)


def test_merge_contracts(spark):
    agents = spark.createDataFrame(
        [("A1", "Lan", "FM", "123", "HN1", dt.date(2023, 1, 9), dt.date(2024, 3, 31)),
         ("A2", "DUMMY X", "GM", None, "HN1", dt.date(2022, 5, 1), dt.date(2024, 3, 31)),
         ("A1", "Lan", "FC", "123", "HN1", dt.date(2023, 1, 9), dt.date(2024, 2, 29)),
         ("A3", "Minh", "IS", "9", "HO1", dt.date(2020, 2, 2), dt.date(2024, 1, 31))],
        "agent string, name string, grade string, id_card string, area string, appointed_date date, cutoff date")
    tpl = spark.createDataFrame([(g, "{{name}}|{{id_card}}|{{appointed_date}}|" + g) for g in templates.CONTRACT_GROUPS],
                                "contract_group string, template string")
    got = {r.agent: (r.file_name, r.document) for r in templates.merge_contracts(agents, tpl).collect()}
    assert got["A1"] == ("FM_Lan_31032024", "Lan|123|09/01/2023|FM")
    assert got["A2"] == ("TRAINEE_DUMMY X_31032024", "DUMMY X||01/05/2022|TRAINEE")
    assert got["A3"][0].startswith("FC_")


def test_nested_projection_reads_only_the_kept_fields(spark, scratch_dir):
    rows = [(1, ("s", "b", "z")), (2, ("s", "b", None)), (3, None)]
    path = f"{scratch_dir}/nested"
    spark.createDataFrame(rows, "id long, address struct<street:string,building:string,zipcode:string>").write.parquet(path)
    kept = text.project_nested(spark.read.parquet(path), ["id", "address.zipcode"])
    assert kept.schema.simpleString() == "struct<id:bigint,address:struct<zipcode:string>>"
    got = {r.id: r.address for r in kept.collect()}
    assert got[1].zipcode == "z" and got[2] is not None and got[2].zipcode is None and got[3] is None
    scan = kept._jdf.queryExecution().executedPlan().toString()
    assert "zipcode" in scan and "street" not in scan.split("ReadSchema")[1]
