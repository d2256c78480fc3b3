"""Strict charset checks done by an exact round trip.

With ``orderweave.session.configure`` applied, ``decode`` replaces bad bytes
and ``encode`` replaces unencodable characters instead of failing the job.  A
replacement never survives the opposite conversion unchanged, so a value is
taken as strictly decodable (or encodable) exactly when the round trip gives
back the same bytes (or text).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(c) -> Column:
    return F.lit(c) if isinstance(c, str) else c


def _dec(c: Column, cs: Column) -> Column:
    # call_function lets the charset be a column (one charset per tenant)
    return F.call_function("decode", c, cs)


def _enc(c: Column, cs: Column) -> Column:
    return F.call_function("encode", c, cs)


def decodes_strictly(payload, charset) -> Column:
    """True when every byte sequence of ``payload`` is valid in ``charset``."""
    payload = _col(payload)
    cs = _lit(charset)
    return _enc(_dec(payload, cs), cs) == payload


def strict_decode(payload, charset) -> Column:
    """Decoded text, or null when any byte sequence is invalid."""
    payload = _col(payload)
    cs = _lit(charset)
    text = _dec(payload, cs)
    return F.when(_enc(text, cs) == payload, text)


def encodable(text, charset) -> Column:
    """True when ``charset`` can hold every character of ``text`` (null text passes)."""
    text = _col(text)
    cs = _lit(charset)
    return F.coalesce(_dec(_enc(text, cs), cs) == text, F.lit(True))
