"""Strict 32-bit integer fields of a comma-separated report line.

A field is valid when it is an optional ``+`` or ``-`` followed by one or more
decimal digits and nothing else, and its value fits in a signed 32-bit
integer. Digits of any script count, by value (full-width ``９`` is 9); nothing
is trimmed, so a space, tab, quote, byte-order mark, point or letter makes the
field invalid.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_INTEGER = r"\A[+-]?[0-9]+\z"


@functools.lru_cache(maxsize=1)
def decimal_digit_map() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit (category Nd) and its ASCII digit.

    Derived from the Unicode database rather than listed by hand; used with
    ``translate`` so that the conversion runs inside the JVM.
    """
    source, target = [], []
    for code in range(128, sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)


def ascii_digits(field: Column) -> Column:
    """The field with every decimal digit of another script replaced by 0-9."""
    source, target = decimal_digit_map()
    return F.translate(field, source, target)


def strict_int(field: Column) -> Column:
    """The field's 32-bit value, or null when the field is missing or invalid."""
    text = ascii_digits(field)
    return F.when(text.rlike(ASCII_INTEGER), text.try_cast("int"))


def split_pieces(line: Column, keep: int) -> Column:
    """The first ``keep`` comma-separated pieces of a line (and the rest as one).

    Pieces after the ``keep``-th are left in one trailing element and never
    inspected, however long they are.
    """
    return F.split(line, ",", keep + 1)
