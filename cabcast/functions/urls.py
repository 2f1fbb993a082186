"""URL parts cut out of raw URL text with plain string rules (nothing decoded)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _before(c: Column, sep: str) -> Column:
    return F.split_part(c, F.lit(sep), F.lit(1))


def url_host(url) -> Column:
    """Host: drop ``android-app://``, ``http://`` and ``https://`` everywhere,
    then keep the text before the first ``/`` and before the first ``?``."""
    s = _col(url)
    for scheme in ("android-app://", "http://", "https://"):
        s = F.replace(s, F.lit(scheme), F.lit(""))
    return _before(_before(s, "/"), "?")


def url_path(url) -> Column:
    """Path without the leading slash, cut at the first ``?``.

    Without a ``/`` the text from the first ``?`` is used (an empty path), and
    without either the whole scheme-less text.
    """
    s = _col(url)
    for scheme in ("http://", "https://"):
        s = F.replace(s, F.lit(scheme), F.lit(""))
    slash = F.instr(s, "/")
    question = F.instr(s, "?")
    tail = (
        F.when(slash > 0, F.substring(s, slash + 1, 1 << 30))
        .when(question > 0, F.substring(s, question, 1 << 30))
        .otherwise(s)
    )
    return _before(tail, "?")


def url_parameter(url, name: str) -> Column:
    """Value after the first ``name=`` anywhere in the URL, up to ``&``; empty is NULL."""
    s = _col(url)
    key = f"{name}="
    pos = F.instr(s, key)
    after = F.when(pos > 0, F.substring(s, pos + len(key), 1 << 30))
    return F.nullif(_before(after, "&"), F.lit(""))
