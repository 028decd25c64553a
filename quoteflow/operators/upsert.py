"""Keyed upserts over immutable Parquet tables.

Parquet has no MERGE, so an upsert is a pure function from (existing, batch)
to the new table, written to a fresh location; both forms are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quoteflow.operators.dedupe import latest_per_key


def replace_keys(existing: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys and replace existing ones with the batch row; never delete.

    The batch must hold one row per key.  A replaced row takes the batch's
    record, lineage and load time even when the record is unchanged.
    """
    kept = existing.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch.select(*existing.columns))


def merge_latest(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Union and keep the greatest row per key by ``order``.

    Order-independent: applying deliveries in any split, or twice, gives the
    same table, and an older delivery arriving late never wins.
    """
    return latest_per_key(existing.unionByName(batch.select(*existing.columns)), keys, order)
