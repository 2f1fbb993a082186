"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL field inside a surrogate key.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols, nulls_as_empty: bool = False) -> Column:
    """Lower-case hex MD5 of the fields as text, joined by ``-``.

    A NULL field is written as the null token, or as the empty string when
    ``nulls_as_empty`` is set.
    """
    token = F.lit("" if nulls_as_empty else NULL_KEY_TOKEN)
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), token) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
