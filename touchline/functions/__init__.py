"""Column expressions shared by the jobs. All are built-in Spark expressions (JVM side)."""

from touchline.functions.text import (
    iso_date, money_to_euros, numeric_text, strip_ws, unicode_digits_to_int,
)
from touchline.functions.checksum import barcode_checksum_hex
from touchline.functions.numeric import clip

__all__ = [
    "iso_date", "money_to_euros", "numeric_text", "strip_ws", "unicode_digits_to_int",
    "barcode_checksum_hex", "clip",
]
