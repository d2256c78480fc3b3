"""Serial ids: one upper-case letter and a fixed number of digits.

The index of an id is ``letter * 10^digits + number`` with ``A`` = 0, so with
nine digits the space runs from ``A000000000`` (0) to ``Z999999999``
(26 * 10^9 - 1).  Text order of well-formed ids equals index order, which is
why the greatest stored id, taken in binary text order, seeds the counter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = 9


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capacity(digits: int = DIGITS) -> int:
    return 26 * 10**digits


def is_serial(c, digits: int = DIGITS) -> Column:
    """True for exactly one character A-Z followed by ``digits`` characters 0-9."""
    return F.coalesce(_col(c).rlike(rf"\A[A-Z][0-9]{{{digits}}}\z"), F.lit(False))


def decode_serial(c, digits: int = DIGITS) -> Column:
    """Index of a well-formed id, else null."""
    c = _col(c)
    value = (F.ascii(F.substring(c, 1, 1)).cast("bigint") - 65) * F.lit(10**digits) + F.substring(
        c, 2, digits
    ).cast("bigint")
    return F.when(is_serial(c, digits), value)


def encode_serial(index, digits: int = DIGITS) -> Column:
    """Id of an index in [0, capacity), else null."""
    index = _col(index).cast("bigint")
    scale = F.lit(10**digits)
    text = F.concat(
        F.chr(F.floor(index / scale).cast("bigint") + 65),
        F.lpad(F.pmod(index, scale).cast("string"), digits, "0"),
    )
    return F.when((index >= 0) & (index < F.lit(capacity(digits))), text)
