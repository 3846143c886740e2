"""Ticket barcode checksum as a column expression.

The checksum starts at 5381 and folds every Unicode code point ``cp`` of the id with
``c = (((c << 5) XOR (c * 31)) + cp) mod 2^32``; the barcode shows it in upper-case
hexadecimal without leading zeros.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHECKSUM_SEED = 5381
MASK_32 = 0xFFFFFFFF


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_points(c) -> Column:
    """Array of the Unicode code points of a string (not UTF-16 units or bytes)."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit("(?s)."), 0), lambda ch: F.ascii(ch))


def barcode_checksum(c) -> Column:
    """32-bit checksum of the text as a long."""
    return F.aggregate(
        code_points(c), F.lit(CHECKSUM_SEED).cast("long"),
        lambda acc, cp: ((F.shiftleft(acc, 5).bitwiseXOR(acc * 31)) + cp).bitwiseAND(F.lit(MASK_32)))


def barcode_checksum_hex(c) -> Column:
    """Checksum in upper-case hexadecimal without leading zeros."""
    return F.hex(barcode_checksum(c))
