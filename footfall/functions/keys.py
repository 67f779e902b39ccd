"""Routing keys: the ``account:store`` text and its stable SHA-1 bucket."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall import settings


def key_string(account_id="account_id", store_id="store_id") -> Column:
    """``account:store``; a null store prints as ``None``, like the word itself.

    A null store and the store named ``None`` therefore share a key string, so
    never group by it: it only feeds the bucket hash.
    """
    a = F.col(account_id) if isinstance(account_id, str) else account_id
    s = F.col(store_id) if isinstance(store_id, str) else store_id
    return F.concat(a.cast("string"), F.lit(":"), F.coalesce(s, F.lit("None")))


def sha1_mod(text: Column, modulus: int) -> Column:
    """SHA-1 of the UTF-8 text read as an unsigned 160-bit integer, modulo ``modulus``.

    No Spark numeric type holds 160 bits, so the hex digest is folded in five
    32-bit chunks: ``r = (r * 2^32 + chunk) mod n``. With ``n < 2^31`` every
    intermediate value fits in a signed 64-bit long.
    """
    if not 0 < modulus < 2**31:
        raise ValueError("bucket count must be between 1 and 2^31 - 1")
    digest = F.sha1(F.encode(text, "UTF-8"))
    n = F.lit(modulus).cast("long")
    acc = F.lit(0).cast("long")
    for i in range(5):
        chunk = F.conv(F.substring(digest, i * 8 + 1, 8), 16, 10).cast("long")
        acc = F.pmod(acc * F.lit(4294967296).cast("long") + chunk, n)
    return acc


def key_bucket(account_id="account_id", store_id="store_id", buckets: int = settings.KEY_BUCKETS) -> Column:
    """The bucket a visit's key is regrouped into, as a decimal string."""
    return sha1_mod(key_string(account_id, store_id), buckets).cast("string")
