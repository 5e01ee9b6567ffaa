"""Salted hashes that give subscribers a deterministic, pseudo-random order.

The ledger stores each hash as an unsigned 64-bit integer, which Spark can only hold as a decimal.
Sorts and comparisons use a *hash key* instead: the hash minus 2**63, an order-preserving long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions import kernels
from holdfast.functions.values import KEY_SEPARATOR, column, level

_SIGN_BIT = -(2**63)


def split_hash_key(id_col: str, salt: str, algorithm: str = "blake2b") -> Column:
    """Return the hash key for the 8-byte big-endian digest of the UTF-8 string ``<id>|<salt>``."""
    salted_id = F.concat(level(id_col), F.lit(KEY_SEPARATOR + salt)).cast("binary")
    if algorithm == "blake2b":
        digest = F.arrow_udf(kernels.blake2b_64, "bigint")(salted_id)
    elif algorithm == "md5":
        digest = F.conv(F.substring(F.md5(salted_id), 1, 16), 16, -10).cast("bigint")
    else:
        raise ValueError(f"Unknown hash algorithm {algorithm!r}")
    return digest.bitwiseXOR(F.lit(_SIGN_BIT))


def hash_key_to_unsigned(hash_key: str | Column) -> Column:
    """Convert a hash key back to its unsigned 64-bit hash."""
    return (column(hash_key).cast("decimal(20,0)") + F.expr(f"{2**63}BD")).cast(
        "decimal(20,0)"
    )


def hash_key_to_fraction(hash_key: str | Column) -> Column:
    """Normalize a hash key to the range [0, 1]."""
    return column(hash_key).cast("double") / 2.0**64 + 0.5


def sample_hash_key(id_col: str, seed: int) -> Column:
    """Return a hash key for sampling, independent of the hash keys used for group assignment."""
    return F.xxhash64(F.lit(f"sample{KEY_SEPARATOR}{seed}"), id_col)
