"""Quote-aware splitting of one delivered CSV line into its fields.

The split is a pair of Java regular expressions, so it runs in the JVM on
every executor: commas outside double quotes separate fields; a field that
starts with a quote runs to the matching closing quote, a doubled quote
inside it is one quote, and text after the closing quote is kept; quotes
inside an unquoted field are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive repeats keep the matcher's stack flat, so fields may have any length.
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
# One field, preceded by its separating comma (a comma is prepended to the line).
_FIELD = rf',("{QUOTED_TEXT}"?[^,]*+|[^,]*+)'
# A quoted field: the quoted part and any text after the closing quote.
_QUOTED = rf'(?s)^"({QUOTED_TEXT})"?(.*+)\z'


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    line = F.when(line.startswith("\ufeff"), F.substring(line, 2, 2**31 - 1)).otherwise(line)
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """array<string> of the parsed fields of a cleaned line."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)

    def unquote(t: Column) -> Column:
        inner = F.replace(F.regexp_extract(t, _QUOTED, 1), F.lit('""'), F.lit('"'))
        # Most quoted fields have quotes at their ends alone, which are cut off without a regular expression.
        between = F.substring(t, F.lit(2), F.length(t) - 2)
        return (F.when(~t.startswith('"'), t).when(t.endswith('"') & ~between.contains('"'), between)
                .otherwise(F.concat(inner, F.regexp_extract(t, _QUOTED, 2))))

    # Without any quote, splitting at the commas gives the same fields.
    return F.when(line.contains('"'), F.transform(tokens, unquote)).otherwise(F.split(line, ","))


def field(fields: Column, i: int) -> Column:
    """Field i (0-based), '' when the line has fewer fields."""
    return F.coalesce(F.get(fields, i), F.lit(""))
