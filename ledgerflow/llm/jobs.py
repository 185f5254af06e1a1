"""Entry points: each applies one operation to a whole stored table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.credentials import PATTERNS, find_credentials, train_scanner
from ledgerflow.llm.extraction import extract_articles
from ledgerflow.llm.language_id import label_languages, train
from ledgerflow.llm.line_runs import drop_repeated_runs
from ledgerflow.llm.mixing import domain_posteriors, mixing_rates, train_classifier, whole_copies
from ledgerflow.llm.near_duplicates import near_duplicates
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.phrases import collocations
from ledgerflow.llm.quality_votes import judge_quality
from ledgerflow.llm.resampling import resample
from ledgerflow.llm.sharding import shuffle_into_shards
from ledgerflow.llm.url_reputation import Rule, judge_urls, with_host_and_path
from ledgerflow.llm.vector_search import nearest_vectors
from ledgerflow.sources.tables import read_table

SHARDS = 8
URL_RULES = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"),
             Rule("allow", "org/fr/")]
#: Shares of the mixed tokens. Domains are what the labels tell apart.
DOMAIN_TARGETS = {"good": 0.90, "poor": 0.08, "toxic": 0.02}
#: Length of the stored embeddings, and one in how many is a query.
VECTOR_SIZE, QUERY_EVERY = 64, 50
TOKENIZER = "word_bpe_49k.json"


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    return shuffle_into_shards(sized, ["doc_id", "text_crc32", "size"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page, by listed rules or its host's record.

    A page's outcome is the label of the stored document that its address numbers: bad if
    that is toxic or of low quality.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = (read_table(spark, tables_dir, "labels").where("doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.max(F.greatest("toxic", 1 - F.col("quality"))).alias("bad")))
    number = F.regexp_extract("path", r"/([0-9]{1,18})(?:[/.]|$)", 1).try_cast("long")
    outcomes = (with_host_and_path(pages).withColumn("doc_id", number)
                .join(labels, "doc_id", "left").select("host", "bad"))
    return judge_urls(pages, outcomes, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "bad_share")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures, rule votes, quality and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality", "votes")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def pack_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with checksums of their ids."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_documents(docs, "doc_id", tokenizer_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def label_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them, by checksum, is never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = train(docs.where("NOT held_out"), "text", "lang", hash_share("doc_id"))
    return label_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def hash_share(column: str) -> Column:
    """A number from 0 up to 1 that the column's value fixes."""
    return F.pmod(F.xxhash64(column), F.lit(1 << 30)) / (1 << 30)


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text of every stored page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_articles(pages).select("page_id", "url", "text", "n_chars")


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that have a label, with their domain: toxic, else poor or good by quality."""
    one = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"), F.min("quality").alias("quality"))
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return docs.select("doc_id", "text").join(one.select("doc_id", domain.alias("domain")), "doc_id")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often every document should be seen for the domains to meet their target shares.

    Without labelled texts nothing is known of domains, and every document is seen once.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_classifier(labelled_domains(docs, read_table(spark, tables_dir, "labels")), "text", "domain",
                             hash_share("doc_id"))
    if model is None:
        words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda w: w != ""))
        return docs.select("doc_id", words.cast("long").alias("n_tokens"), *[F.lit(None).cast("double").alias(f"p_{d}") for d in sorted(DOMAIN_TARGETS)],
                           F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    mixed = mixing_rates(domain_posteriors(docs, model).drop("text"), model.domains, DOMAIN_TARGETS)
    return mixed.select(
        "doc_id", "n_tokens", *[F.get("posteriors", F.lit(i)).alias(f"p_{d}") for i, d in enumerate(model.domains)],
        "rate", whole_copies(F.col("rate"), hash_share("doc_id")).alias("copies"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near duplicates of every document; one document of each group is kept."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("doc").alias("doc_id"), "n_shingles", "component_id",
                        F.col("doc").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the line runs that earlier documents already had."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_runs(docs).select("doc_id", "text", "lines_dropped")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth stored embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, "vec_id", "embedding", F.col("vec_id") % QUERY_EVERY == 0, VECTOR_SIZE)


def draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents of 20 words or more by how much their words are the benchmark's."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return resample(docs, read_table(spark, tables_dir, "benchmark"), percent=10, least_features=20, seed=2024)


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most telling phrases of two to five words in each language."""
    docs = read_table(spark, tables_dir, "documents").select("text", "lang")
    return collocations(docs, F.coalesce("lang", F.lit("und"))).withColumnRenamed("grp", "lang")


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials of every document: counts per pattern, a checksum of those, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_credentials(docs, train_scanner(docs)).select("doc_id", "spans")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(of_kinds(*PATTERNS)).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
