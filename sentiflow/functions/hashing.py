"""Token-to-bucket hashes.

Spark ML's ``HashingTF`` deals tokens to buckets by MurmurHash3.  The saved-model
tables use another layout: the first eight hex digits of the token's MD5 as an
integer, modulo the width.  The two do not agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEATURE_WIDTH = 65536


def md5_bucket(c: Column | str, width: int = FEATURE_WIDTH) -> Column:
    """Bucket of a token in the saved-model layout: first 8 hex digits of MD5, mod width."""
    text = F.col(c) if isinstance(c, str) else c
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint"),
                  F.lit(width)).cast("int")


def md5_buckets(tokens: Column | str, width: int = FEATURE_WIDTH) -> Column:
    arr = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.transform(arr, lambda t: md5_bucket(t, width))


def portable_hash(c: Column) -> Column:
    """First 8 hex digits of ``md5`` of a string as a BIGINT; the same in any SQL engine."""
    return F.conv(F.substring(F.md5(c), 1, 8), 16, 10).cast("bigint")
