"""Hash-based pseudorandom values derived from a key, so retries and reruns are deterministic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, pmod, substring, xxhash64


def random_sort_key(salt: str, *key: Column | str) -> Column:
    """Return a uniform 64-bit hash of the key. Sorting by it gives a different pseudorandom order for each salt."""
    return xxhash64(lit(salt), *key)


def uniform_int(
    low: Column | int, high: Column | int, salt: str, *key: Column | str
) -> Column:
    """Return a uniformly distributed integer from `low` to `high`, inclusive."""
    return low + pmod(random_sort_key(salt, *key), lit(high - low + 1))


def portable_uniform_int(low: int, high: int, salt: str, key: Column | str) -> Column:
    """Like `uniform_int`, but use the first 32 bits of MD5("salt|key") so any system can reproduce the value."""
    digest = md5(concat(lit(f"{salt}|"), key))
    return low + conv(substring(digest, 1, 8), 16, 10).cast("bigint") % (high - low + 1)
