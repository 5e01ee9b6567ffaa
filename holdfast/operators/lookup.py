"""Skew-aware lookup joins, for inputs where a single key may account for many of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import column, total
from holdfast.session import fits_broadcast, coalesce_if_small
from holdfast.sources.staging import stage

# A key with at least this share of the rows is hot, so there are at most 1000 hot keys.
HOT_KEY_SHARE = 0.001

_FIELD_BYTES = 16
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")


class LookupTable:
    """A lookup table with a few rows per key, materialized and sized once for reuse in joins.

    A small table is broadcast in full. Otherwise only its hot-key entries are broadcast, so rows
    with those keys avoid a shuffle and the rest use a shuffle join without skew. Keys are compared
    null-safely. Pass ``staged`` if the table is already a plain scan of stored data.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], *, staged: bool = False
    ) -> None:
        if not keys:
            raise ValueError("A lookup needs at least one key column")
        self.keys = list(keys)
        self.table = table if staged else stage(table)
        self.is_small = is_broadcastable(self.table)

    def largest(self, count_col: str) -> int:
        """Return the maximum value of ``count_col``, or zero if the table is empty."""
        return self.table.agg(F.max(count_col)).first()[0] or 0

    def attach(
        self, df: DataFrame, how: str = "left", condition: Column | None = None
    ) -> DataFrame:
        """Join ``df``, as the left side, to the table on the keys and the optional ``condition``.

        If the table is too large to broadcast, ``df`` is read three times, so it should be a plain scan.
        """
        if self.is_small:
            return null_safe_join(
                df, F.broadcast(self.table), self.keys, how, condition
            )
        key_hash = F.xxhash64(
            *[F.col(key).try_cast(df.schema[key].dataType) for key in self.keys]
        )
        hot_key_hashes = (
            df.select(key_hash.alias("key"))
            .freqItems(["key"], HOT_KEY_SHARE)
            .first()[0]
        )
        is_hot = key_hash.isin(hot_key_hashes)
        hot_entries = F.broadcast(self.table.filter(is_hot))
        hot_joined = null_safe_join(
            df.filter(is_hot), hot_entries, self.keys, how, condition
        )
        return hot_joined.unionByName(
            null_safe_join(df.filter(~is_hot), self.table, self.keys, how, condition)
        )


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join on ``keys`` with null-safe equality, so that null keys match each other."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in key_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table's estimated uncompressed size fits the broadcast limit."""
    row_bytes = F.lit(_FIELD_BYTES * len(table.columns)).cast("bigint")
    for name, data_type in table.dtypes:
        if data_type.startswith(_VARIABLE_WIDTH_TYPES):
            row_bytes += F.coalesce(
                F.octet_length(column(name).cast("string")), F.lit(0)
            )
    size_bytes = coalesce_if_small(table).agg(total(row_bytes)).first()[0]
    return fits_broadcast(table.sparkSession, size_bytes)
