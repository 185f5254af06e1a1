"""Table writes: replaced partitions, stamped append, insert of absent keys, update by key,
and SQL over a registered view.

Writes never delete anything: replaced partitions go to new folders that a manifest points
to, and appends check keys against what is stored.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.session import materialize
from ledgerflow.sources.tables import if_stored


def _manifest(spark: SparkSession, table_root: str) -> tuple[int, list]:
    """The latest version and its entries: which folder holds which partition."""
    stored = if_stored(lambda: spark.read.schema("version int, value string, folder string, part_column string, layout string")
                       .json(f"{table_root}/_manifest"))
    version = None if stored is None else stored.agg(F.max("version")).first()[0]
    return (0, []) if version is None else (version, stored.where(F.col("version") == version).collect())


def partition_values(spark: SparkSession, table_root: str) -> list[str]:
    """The partitions that the table has now, as text."""
    return sorted(e.value for e in _manifest(spark, table_root)[1] if e.value is not None)


def replace_partitions(rows: DataFrame, table_root: str, column: str, stale: Sequence[str] = ()) -> int:
    """Store ``rows`` in partitions by ``column`` in place of the table's partitions of the same
    values and of ``stale``. Returns the table's new version.

    Only the new partitions are written, to a folder of their own. A manifest then maps every
    partition to the folder that holds it; it appears as one file, so readers see all of the
    table before or all of it after, and files of other partitions stay as they are.
    """
    spark = rows.sparkSession
    version, entries = _manifest(spark, table_root)
    folder = f"part-{version + 1:06d}-{uuid.uuid4().hex[:8]}"
    rows.write.mode("errorifexists").partitionBy(column).parquet(f"{table_root}/{folder}")
    written = spark.read.schema(rows.schema).parquet(f"{table_root}/{folder}").select(F.col(column).cast("string")).distinct()
    new = {r[0] for r in written.collect()}
    kept = [(e.value, e.folder) for e in entries if e.folder and e.value not in new and e.value not in stale]
    layout = rows.schema.json()
    listed = [(version + 1, v, f, column, layout) for v, f in kept + [(v, folder) for v in new]] or [(version + 1, None, None, column, layout)]
    (spark.createDataFrame(listed, "version int, value string, folder string, part_column string, layout string").coalesce(1)
     .write.mode("append").json(f"{table_root}/_manifest"))
    return version + 1


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    """The table as its latest manifest lists it; only the listed partitions are read."""
    _, entries = _manifest(spark, table_root)
    if not entries:
        raise FileNotFoundError(f"no table under {table_root}")
    schema, column = StructType.fromJson(json.loads(entries[0].layout)), entries[0].part_column
    out = None
    for folder in sorted({e.folder for e in entries if e.folder}):
        values = [e.value for e in entries if e.folder == folder]
        wanted = F.col(column).cast("string").isin([v for v in values if v is not None])
        if None in values:
            wanted |= F.col(column).isNull()
        part = spark.read.schema(schema).parquet(f"{table_root}/{folder}").where(wanted).select(*schema.names)
        out = part if out is None else out.unionByName(part)
    return spark.createDataFrame([], schema) if out is None else out


def append_stamped(df: DataFrame, path: str, stamp_col: str, stamp: Any) -> None:
    """Append rows stamped with a load date or cutoff."""
    df.withColumn(stamp_col, F.lit(stamp)).write.mode("append").parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    return if_stored(lambda: spark.read.parquet(path))


def insert_absent(df: DataFrame, path: str, key: Sequence[str]) -> None:
    """Append only rows whose key is not yet stored (and each new key once)."""
    new = df.dropDuplicates(list(key))
    stored = read_if_exists(df.sparkSession, path)
    if stored is not None:
        new = new.join(stored.select(*key), list(key), "left_anti")
    new.write.mode("append").parquet(path)


def update_by_key(table_root: str, updates: DataFrame, key: str, columns: Sequence[str], open_rows: Column,
                  bucket: str = "bucket") -> int:
    """Set ``columns`` of stored rows from ``updates`` with the same ``key``; returns how many changed.

    Only rows that ``open_rows`` holds for are changed, so updates that arrive twice or late change
    nothing. The table is partitioned by ``bucket``, a hash of the key, and only the partitions
    with changes are written anew. Keys that the table lacks are left out; of several updates of
    one key any may count, so give one each.
    """
    spark = updates.sparkSession
    table = read_current(spark, table_root)
    new = updates.dropDuplicates([key]).select(F.col(key).alias("__key"), *[F.col(c).alias(f"__{c}") for c in columns])
    changes = materialize(table.where(open_rows).select(key, bucket).join(new, F.col(key) == F.col("__key")).drop("__key"))
    touched = [r[0] for r in changes.select(bucket).distinct().collect()]
    if not touched:
        return 0
    rows = table.where(F.col(bucket).isin(touched)).join(
        changes.drop(bucket).withColumn("__changed", F.lit(True)), key, "left")
    changed = F.col("__changed").isNotNull() & open_rows
    rows = rows.select(*[F.when(changed, F.col(f"__{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
                         for c in table.columns])
    replace_partitions(rows, table_root, bucket)
    return changes.count()


def sql_over_view(df: DataFrame, name: str, sql: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Register ``df`` as a temporary view and run parameterised SQL over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql, args=args or {})
