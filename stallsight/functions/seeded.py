"""Deterministic random values, derived by hashing a seed with each row's key.

The values are therefore independent of partitioning, row order and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring

DEFAULT_SEED = 42

_HEX_DIGITS = 13


def shuffle_key(seed: int, *key_cols: Column | str) -> Column:
    """Return the hex MD5 of ``seed:key``, for sorting rows into a reproducible random order."""
    return md5(concat_ws(":", lit(str(seed)), *key_cols))


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a deterministic, uniformly distributed value in [0, 1)."""
    hex_prefix = substring(shuffle_key(seed, *key_cols), 1, _HEX_DIGITS)
    return conv(hex_prefix, 16, 10).cast("double") / float(16**_HEX_DIGITS)
