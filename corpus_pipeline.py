"""Turn stored documents into training sequences, one stage after another.

Each stage takes (spark, docs, tables_dir); its result is stored before the next one reads
it. All but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.jobs import DOMAIN_TARGETS, hash_share, labelled_domains, tokenizer_path
from ledgerflow.llm.language_id import UNKNOWN, WINDOW, label_languages, least_score, train
from ledgerflow.llm.line_runs import drop_repeated_runs
from ledgerflow.llm.mixing import domain_posteriors, mixing_rates, train_classifier, whole_copies
from ledgerflow.llm.near_duplicates import without_near_duplicates
from ledgerflow.llm.packing import pack_documents
from ledgerflow.session import scratch_path
from ledgerflow.sources.tables import read_table


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are not text in any language the corpus has labels for.

    Without any label there is nothing to judge by, and all documents stay.
    """
    model = train(docs, "text", "lang", hash_share("doc_id"))
    if model is None:
        return docs
    path = scratch_path(spark, "scored")
    label_languages(docs, model, least=0.0).write.parquet(path)
    scored = spark.read.parquet(path)
    doubtful = (F.col("score") < least_score(scored, "text", "lang")) & (F.octet_length("text") >= WINDOW)
    return scored.where((F.col("lang_pred") != UNKNOWN) & ~doubtful).select(*docs.columns)


def drop_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete later copies of repeated passages, and documents of which nothing is left."""
    cut = drop_repeated_runs(docs).where("lines_dropped = 0 OR trim(text) <> ''")
    length = F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose texts share four fifths of their shingles."""
    return without_near_duplicates(docs, similarity=80)


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that domains come near their target shares."""
    model = train_classifier(labelled_domains(docs, read_table(spark, tables_dir, "labels")), "text", "domain",
                             hash_share("doc_id"))
    if model is None:
        return docs
    rated = mixing_rates(domain_posteriors(docs, model), model.domains, DOMAIN_TARGETS)
    copies = whole_copies(F.col("rate"), hash_share("doc_id"))
    return rated.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), copies))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into full sequences of tokens, similar ones side by side."""
    return pack_documents(docs, "doc_id", tokenizer_path())


STAGES = [
    ("language", keep_languages),
    ("passages", drop_passages),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; stages in between go to the shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
