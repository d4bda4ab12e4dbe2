"""Deterministic identifiers derived from the data, stable across recomputation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, md5, regexp_replace

_SIGN_BIT = -(2**63)


def hex_id(*hashes: Column) -> Column:
    """Concatenate 64-bit hashes into one string, with 16 hex digits per hash."""
    return concat(*(F.hex(hash_value.bitwiseOR(_SIGN_BIT)) for hash_value in hashes))


def hashed_uuid(*columns: Column) -> Column:
    """Return the 128-bit MD5 hash of the columns, formatted as a UUID."""
    return regexp_replace(
        md5(concat_ws(":", *columns)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
