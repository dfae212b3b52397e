"""Deterministic pseudo-random values per key, independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)


def md5_bucket(key_col: str, salt: int | str, n_buckets: int) -> Column:
    """Return the first 32 bits of the MD5 of ``<salt>:<key>``, modulo ``n_buckets``.

    MD5 is available in every SQL engine, so the buckets can be reproduced outside Spark.
    """
    digest = md5(concat(lit(f"{salt}:"), col(key_col)))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % n_buckets).cast(
        "int"
    )


def uniform_hash(key_col: str, seed: int) -> Column:
    """Hash each key to a uniform value in [0, 1). Cheap enough to compute for every event."""
    return shiftrightunsigned(xxhash64(lit(seed), col(key_col)), 11) / float(2**53)
