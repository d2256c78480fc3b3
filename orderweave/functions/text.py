"""Text predicates: one shared meaning of blank, trimming and byte length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank: null, empty, or only Java white space.  U+3000 (ideographic space)
# counts as white space; U+00A0 does not, as in Java.
_BLANK_PATTERN = r"\A\p{javaWhitespace}*\z"
# Code points up to U+0020, the set Java's String.trim removes.
_TRIM_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
_UNTRIMMED_PATTERN = r"\A[\x00-\x20]|[\x00-\x20]\z"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c) -> Column:
    """True when the value is null, empty or only white space."""
    c = col_of(c)
    return c.isNull() | c.rlike(_BLANK_PATTERN)


def trim_controls(c) -> Column:
    """Remove code points up to U+0020 at both ends (Java ``String.trim``)."""
    return F.regexp_replace(col_of(c), _TRIM_PATTERN, "")


def untrimmed(c) -> Column:
    """True when a non-null value starts or ends with a code point up to U+0020."""
    return col_of(c).rlike(_UNTRIMMED_PATTERN)


def utf8_length(c) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(col_of(c))


def only_ascii_digits(c) -> Column:
    """True when the value is one or more of the ASCII digits 0-9 and nothing else."""
    return col_of(c).rlike(r"\A[0-9]+\z")
