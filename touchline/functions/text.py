"""Text cleaning and parsing expressions."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad .. hair space, line separator, paragraph separator, narrow no-break space,
# medium mathematical space, ideographic space.
WHITE_SPACE_CLASS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# The same characters as a plain set, for trimming without a regular expression.
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")

# Decimal number text: optional sign, digits with an optional point (or a leading point),
# optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"



def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII digit of equal value.

    Built from the Unicode database of the running Python rather than listed by hand.
    """
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if cp > 0x7F and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


UNICODE_DIGITS, ASCII_DIGITS = _decimal_digit_table()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding Unicode white space (``trim`` only removes spaces).

    ``btrim`` with an explicit character set strips by code point without a regular
    expression, several times faster than an anchored ``regexp_replace``.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def iso_date(c) -> Column:
    """Parse text written exactly ``yyyy-MM-dd`` as a real calendar date, else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def numeric_text(c) -> Column:
    """Parse decimal number text (sign, point, exponent) as a double, else null.

    The regex guard keeps forms such as ``1d``, ``NaN`` or ``Infinity`` out, which a plain
    cast would accept.
    """
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def money_to_euros(c) -> Column:
    """Market value text to euros.

    Strip, drop every ``€`` and ``,``; a trailing K, M or B (any case) multiplies by
    1e3, 1e6 or 1e9; the remainder must be decimal number text, else null.
    """
    t = F.translate(strip_ws(c), "€,", "")
    last = F.upper(F.substring(t, -1, 1))
    factor = (F.when(last == "K", F.lit(1e3)).when(last == "M", F.lit(1e6))
              .when(last == "B", F.lit(1e9)).otherwise(F.lit(1.0)))
    body = F.regexp_replace(t, r"[KkMmBb]\z", "")
    return F.when(F.length(t) > 0, numeric_text(strip_ws(body)) * factor)


def unicode_digits_to_int(c) -> Column:
    """Digits of any supported script, read by digit value, as an int (null when too large)."""
    return F.translate(_col(c), UNICODE_DIGITS, ASCII_DIGITS).try_cast("int")
