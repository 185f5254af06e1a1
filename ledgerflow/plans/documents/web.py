"""Stored web pages and linked JSON documents: HTML table rows, GDP table, crawl state,
link frontier.

HTML parsing runs in a pandas step per partition with the standard-library parser (one
page never spans tasks); everything after it is DataFrame work.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.sinks import replace_partitions, update_by_key
from ledgerflow.session import materialize

ROW_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("cell", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("link_text", T.StringType()),
])


class _TableBodies(HTMLParser):
    """Collects, per <tbody>, its rows; per row, its <td> cells as [first text, first
    link text]. End tags may be missing: a cell, row or body ends where the next one
    starts. A table inside a cell has bodies of its own and leaves the outer cell open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.bodies: list[list[list[list[str | None]]]] = []
        self._outer = []
        self._leave_body()

    def _leave_body(self) -> None:
        self._body = self._row = None
        self._leave_cell()

    def _leave_cell(self) -> None:
        self._cell = None
        self._in_a = False

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._outer.append((self._body, self._row, self._cell, self._in_a))
            self._leave_body()
        elif tag in ("tbody", "thead", "tfoot"):
            self._leave_body()
            if tag == "tbody":
                self._body = []
                self.bodies.append(self._body)
        elif tag == "tr" and self._body is not None:
            self._leave_cell()
            self._row = []
            self._body.append(self._row)
        elif tag in ("td", "th") and self._row is not None:
            self._leave_cell()
            if tag == "td":
                self._cell = [None, None]
                self._row.append(self._cell)
        elif tag == "a" and self._cell is not None:
            self._in_a = True

    def handle_endtag(self, tag):
        if tag == "a":
            self._in_a = False
        elif tag in ("td", "th"):
            self._leave_cell()
        elif tag == "tr":
            self._leave_cell()
            self._row = None
        elif tag == "tbody":
            self._leave_body()
        elif tag == "table" and self._outer:
            self._body, self._row, self._cell, self._in_a = self._outer.pop()

    def handle_data(self, data):
        if self._cell is None or not data.strip():
            return
        if self._cell[0] is None:
            self._cell[0] = data.strip()
        if self._in_a and self._cell[1] is None:
            self._cell[1] = data.strip()


def html_table_rows(pages: DataFrame, table_index: int, cells: Sequence[int]) -> DataFrame:
    """Rows of the n-th (1-based) table body of each page: rows without cells are
    skipped; for each chosen cell (1-based) its first text and first link text, with the
    row's position among the kept rows."""
    wanted = list(cells)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for pid, html in zip(b["page_id"], b["html"]):
                p = _TableBodies()
                p.feed(html or "")
                p.close()
                if len(p.bodies) < table_index:
                    continue
                kept = [r for r in p.bodies[table_index - 1] if r]
                for i, r in enumerate(kept, start=1):
                    for c in wanted:
                        text, link = r[c - 1] if c <= len(r) else (None, None)
                        out.append((int(pid), i, c, text, link))
            yield pd.DataFrame(out, columns=[f.name for f in ROW_SCHEMA.fields])

    return pages.select("page_id", "html").mapInPandas(parse, ROW_SCHEMA)


def gdp_table(pages: DataFrame, table_index: int = 3, value_scale: float = 1000.0,
              minimum: float = 100.0) -> DataFrame:
    """Country GDP from the n-th table: rows whose name is a link and whose value is not
    a dash, millions converted to billions (2 places), kept at ``minimum`` or more."""
    rows = html_table_rows(pages, table_index, [1, 3])
    name = rows.where(F.col("cell") == 1).select("page_id", "row", F.col("link_text").alias("country"))
    value = rows.where(F.col("cell") == 3).select("page_id", "row", F.col("text").alias("raw"))
    j = name.join(value, ["page_id", "row"]).where(
        F.col("country").isNotNull() & F.col("raw").isNotNull() & ~F.col("raw").isin("—", "-", "–"))
    millions = F.regexp_replace("raw", ",", "").try_cast("double")
    out = j.select("page_id", "row", "country",
                   F.round(millions / value_scale, 2).alias("gdp_usd_billions"))
    return out.where(F.col("gdp_usd_billions") >= minimum)


def crawl_summary(docs: DataFrame) -> DataFrame:
    """Stored URLs by crawl state: pending (no status), good (200) and failed (other)."""
    return docs.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status").isNull()).alias("pending"),
        F.count_if(F.col("status") == 200).alias("good"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != 200)).alias("failed"))


#: Partitions of a stored crawl table; an update writes only those that it touches.
CRAWL_BUCKETS = 32
LINK_FIELDS = ("films", "species", "vehicles", "starships", "characters")


def document_links(docs: DataFrame, body_col: str = "body") -> DataFrame:
    """(url, link) for every URL listed in the document's link fields; a field that is
    missing or not a list is skipped."""
    arrays = [F.from_json(F.get_json_object(body_col, f"$.{f}"), "array<string>") for f in LINK_FIELDS]
    return docs.select(F.col("url"), F.explode(F.flatten(F.array(
        *[F.coalesce(a, F.array().cast("array<string>")) for a in arrays]))).alias("link")) \
        .where(F.col("link").isNotNull())


def link_frontier(crawl: DataFrame, rounds: int | None = None, store: DataFrame | None = None) -> DataFrame:
    """Grow a crawl frontier for ``rounds`` rounds, or until no new URL appears.

    ``crawl`` holds known URLs (url, status, body). Each round first fetches the pending
    URLs (NULL status) from the document ``store`` (url, body) when one is given: found
    ones get status 200 and their body, the others 404. It then follows the link fields
    of the documents fetched so far and not yet expanded, and adds the linked URLs not
    yet known as pending. Returns (url, status, body, round_added). Every round is
    checkpointed to the shared checkpoint folder, so lineage stays one round deep.
    """
    cols = ["url", "status", "body", "round_added"]
    known = crawl.select("url", F.col("status").cast("int").alias("status"), "body", F.lit(0).alias("round_added"))
    expand = known.where(F.col("body").isNotNull())
    for r in itertools.count(1) if rounds is None else range(1, rounds + 1):
        if store is not None:
            pending = known.where(F.col("status").isNull()).select("url", "round_added")
            fetched = materialize(pending.join(store.select("url", "body"), "url", "left").select(
                "url", F.when(F.col("body").isNotNull(), 200).otherwise(404).cast("int").alias("status"), "body", "round_added"))
            known = known.where(F.col("status").isNotNull()).select(*cols).unionByName(fetched)
            found = fetched.where(F.col("body").isNotNull())
            expand = expand.unionByName(found) if r == 1 else found
        links = document_links(expand).select(F.col("link").alias("url")).distinct()
        new = materialize(links.join(known.select("url"), "url", "left_anti").select(
            "url", F.lit(None).cast("int").alias("status"), F.lit(None).cast("string").alias("body"), F.lit(r).alias("round_added")))
        known = materialize(known.unionByName(new))
        expand = expand.limit(0)
        if new.isEmpty():
            break
    return known


def start_crawl_table(urls: DataFrame, table_root: str) -> None:
    """Store one pending row per URL, spread over partitions by a hash of it."""
    bucket = F.pmod(F.xxhash64("url"), F.lit(CRAWL_BUCKETS)).cast("int")
    none = F.lit(None)
    rows = urls.select("url", none.cast("int").alias("status"), none.cast("string").alias("body"), bucket.alias("bucket"))
    replace_partitions(rows.distinct(), table_root, "bucket")


def record_fetches(results: DataFrame, table_root: str) -> int:
    """Set status and body of the pending URLs that ``results`` (url, status, body) names.

    Finished URLs keep what they have and unknown ones are left out, so results may arrive in
    any batches, late or twice. Returns the number of rows changed.
    """
    return update_by_key(table_root, results, "url", ["status", "body"], F.col("status").isNull())
