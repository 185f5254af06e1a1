"""Document job entry points over the stored tables: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.sinks import read_current
from ledgerflow.plans.documents import mail, text, web
from ledgerflow.session import materialize, scratch_path
from ledgerflow.sources.tables import read_table, tables


def text_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.text_paragraphs(tables(spark, tables_dir)("documents"))


def _raw(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_documents").where(F.col("kind") == kind)


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir, "page").select(F.col("document_id").alias("page_id"), F.col("body").alias("html"))


def html_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three columns of the first table of every stored page."""
    return web.html_table_rows(_pages(spark, tables_dir), 1, [1, 2, 3])


def gdp_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web.gdp_table(_pages(spark, tables_dir))


def parse_mail_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first Date header of every well-formed stored message, as text and in UTC."""
    raw = _raw(spark, tables_dir, "mail").select(F.col("document_id").alias("id"), F.col("body").alias("raw"))
    header = F.regexp_extract("headers", r"(?m)^Date: (.*)$", 1)
    return mail.parse_mail(raw).where(F.col("reject_reason").isNull()).select(
        "id", header.alias("date_header"), mail.parse_mail_date(header).alias("sent_at"))


def _stored_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body per stored URL: that of the first document that has one."""
    first = F.min(F.when(F.col("body").isNotNull(), F.struct("document_id", "body")))
    return _raw(spark, tables_dir, "json").groupBy("url").agg(first["body"].alias("body"))


def link_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow the links of all stored JSON documents until no new URL appears."""
    fetched = _stored_json(spark, tables_dir).select("url", F.lit(200).alias("status"), "body")
    return web.link_frontier(fetched).select("url", "status", "round_added")


def crawl_state_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every known URL as pending, record what was fetched for it, and return the table.

    Results come in two batches, the second of which repeats the first.
    """
    urls = materialize(link_frontier(spark, tables_dir).select("url"))
    root = scratch_path(spark, "crawl")
    web.start_crawl_table(urls, root)
    stored = _stored_json(spark, tables_dir)
    results = materialize(urls.join(stored, "url", "left").select(
        "url", F.when(F.col("body").isNotNull(), 200).otherwise(404).alias("status"), "body"))
    web.record_fetches(results.where("status = 200"), root)
    web.record_fetches(results, root)
    return read_current(spark, root).select("url", "status", "body", F.length("body").alias("chars"))
