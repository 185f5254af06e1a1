"""Removal of delivered copies.

Source feeds repeat rows. Where a key identifies a row, copies share the key and are
identical, so keeping any one per key is exact. ``dropDuplicates`` runs as an aggregate
with a map-side partial step, and it shuffles on the whole key, which spreads evenly even
when one account owns a large share of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key; for tables whose rows equal in ``keys`` are copies."""
    return df.dropDuplicates(list(keys))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop whole-row duplicates."""
    return df.distinct()
