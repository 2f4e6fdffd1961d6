"""Text helpers as native column expressions (no Python UDFs).

Spark's ``trim`` removes only U+0020 by default; people data carries tabs, no-break
spaces and other Unicode white space, so all characters that Python's ``str.strip``
removes are named. Trimming looks at the ends of a text alone, while a regular
expression would try every position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's White_Space property plus the information
# separators U+001C..U+001F, which Python also treats as white space).
WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"

# The same characters one by one.
WS_CHARS = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                             0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# A whole integer: optional sign, digits only.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def text(c) -> Column:
    """The column as a string, null read as ''."""
    return F.coalesce(c if isinstance(c, Column) else F.col(c), F.lit(""))


def ustrip(c) -> Column:
    """Strip Unicode white space at both ends; null stays null."""
    c = c if isinstance(c, Column) else F.col(c)
    return F.btrim(c, F.lit(WS_CHARS))


def collapse_ws(c: Column) -> Column:
    """Replace every run of white space by one space."""
    return F.regexp_replace(c, f"{WS}+", " ")


def is_blank(c: Column) -> Column:
    """True for '' and for text made only of white space."""
    return ustrip(text(c)) == F.lit("")


def digit_letter_mask(c: Column) -> Column:
    """Spelling pattern of a value: ASCII digits -> '9', letters -> 'a'."""
    return F.regexp_replace(F.regexp_replace(ustrip(text(c)), "[0-9]", "9"),
                            r"\p{L}", "a")
