"""Field normalizers as Spark column expressions.

Every function maps a raw text column to its normalized value and runs inside
whole-stage code generation. Dirty text never raises: casts are ``try_``
casts guarded by a regular expression, so ANSI mode cannot abort a load.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkforge.functions.text import PLAIN_DECIMAL, PLAIN_INTEGER, WS, collapse_ws, text, ustrip

# Canonical spellings of city aliases (lower-case alias -> canonical name).
CITY_ALIASES = {
    "gurgaon": "Gurugram",
    "gurugram": "Gurugram",
    "bengaluru": "Bengaluru",
    "bangalore": "Bengaluru",
    "noida": "Noida",
    "pune": "Pune",
    "delhi": "Delhi NCR",
    "new delhi": "Delhi NCR",
    "delhi ncr": "Delhi NCR",
}

# Whole-value pattern of an acceptable email address.
EMAIL_PATTERN = r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+$"

# Verified flags read as true (after strip and lower-case).
VERIFIED_TRUE = ["y", "yes", "verified", "true", "1"]

# English three-letter month names, in calendar order.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun",
          "jul", "aug", "sep", "oct", "nov", "dec"]


def _lit_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def norm_name(raw) -> Column:
    """Trimmed, single-spaced name; each word capitalised except short
    initials such as 'R.' that are kept as typed."""
    cleaned = collapse_ws(ustrip(text(raw)))
    words = F.split(cleaned, " ")
    fixed = F.transform(
        words,
        lambda w: F.when((F.length(w) <= 2) & w.endswith("."), w).otherwise(F.initcap(w)))
    # Without a full stop there are no initials, and the name is capitalised as a whole.
    return F.when(text(raw).contains("."), F.array_join(fixed, " ")).otherwise(F.initcap(cleaned))


def norm_email(raw) -> Column:
    """Lower-case trimmed email if it is well formed, else ''."""
    return F.regexp_extract(F.lower(ustrip(text(raw))), EMAIL_PATTERN, 0)


def norm_phone(raw) -> Column:
    """Ten-digit phone after dropping a 91 or 0 trunk prefix, else ''."""
    digits = F.regexp_replace(text(raw), "[^0-9]+", "")
    return F.regexp_extract(digits, "^(?:91|0)?([0-9]{10})$", 1)


def title_runs(c: Column) -> Column:
    """Title case where every run of letters starts upper-case and the
    other characters stay as they are ('o'neil town' -> "O'Neil Town")."""
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(F.transform(runs, lambda w: F.initcap(w)), "")


def norm_city(raw) -> Column:
    """Canonical city for known aliases, else the trimmed text in title case."""
    cleaned = ustrip(text(raw))
    alias = F.try_element_at(_lit_map(CITY_ALIASES), F.lower(cleaned))
    return F.coalesce(alias, title_runs(cleaned))


def _date_or_null(year: Column, month: Column, day: Column) -> Column:
    """ISO date text if year-month-day exists, else null."""
    parsed = F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-M-d")
    return F.date_format(parsed, "yyyy-MM-dd")


def iso_date(raw) -> Column:
    """ISO date from the first of five layouts that fits, else null."""
    s = ustrip(text(raw))
    ymd = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    dmy = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"
    mdy = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    dby = rf"^([0-9]{{1,2}}){WS}+([A-Za-z]{{3}}){WS}+([0-9]{{4}})$"
    ysl = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"

    def part(pattern, i):
        return F.regexp_extract(s, pattern, i)

    month_no = F.try_element_at(
        _lit_map({m: str(i + 1) for i, m in enumerate(MONTHS)}), F.lower(part(dby, 2)))
    candidates = [
        F.when(s.rlike(ymd), _date_or_null(part(ymd, 1), part(ymd, 2), part(ymd, 3))),
        F.when(s.rlike(dmy), _date_or_null(part(dmy, 3), part(dmy, 2), part(dmy, 1))),
        F.when(s.rlike(mdy), _date_or_null(part(mdy, 3), part(mdy, 1), part(mdy, 2))),
        F.when(s.rlike(dby) & month_no.isNotNull(),
               _date_or_null(part(dby, 3), month_no, part(dby, 1))),
        F.when(s.rlike(ysl), _date_or_null(part(ysl, 1), part(ysl, 2), part(ysl, 3))),
    ]
    return F.coalesce(*candidates)


def norm_date(raw) -> Column:
    """ISO date of the text if a layout fits, else the stripped text."""
    return F.coalesce(iso_date(raw), ustrip(text(raw)))


def norm_ctc(raw) -> Column:
    """Current CTC in lakh per annum: amounts above 100 are rupees and are
    divided by 100,000; rounded half to even to 2 decimals; null if the text
    is not a plain decimal number."""
    s = ustrip(text(raw))
    v = s.try_cast("decimal(38,17)")
    lpa = F.when(v > 100, F.bround(v / F.lit(100000), 2)).otherwise(F.bround(v, 2))
    return F.when(s.rlike(PLAIN_DECIMAL), lpa.cast("double"))


def rate_parts(raw) -> Column:
    """struct<hourly, monthly, valid> from rate text such as '1415/hr' or
    '15k/month'. The amount is made of the digits and dots of the text."""
    s = F.lower(ustrip(text(raw)))
    kept = F.regexp_replace(s, "[^0-9.]", "")
    valid = kept.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$")
    amount = F.when(valid, kept.try_cast("double"))
    hourly = F.when(s.contains("hr"), amount)
    monthly = F.when(~s.contains("hr") & s.contains("month"),
                     F.when(s.contains("k"), amount * 1000.0).otherwise(amount))
    return F.struct(hourly.alias("hourly"), monthly.alias("monthly"), valid.alias("valid"))


def norm_verified(raw) -> Column:
    """True for y, yes, verified, true and 1 (any case, padded); else false."""
    return F.lower(ustrip(text(raw))).isin(VERIFIED_TRUE)


def norm_skills(raw) -> Column:
    """Comma-separated skills, trimmed, lower-case, empties dropped,
    order and repeats kept."""
    pieces = F.transform(F.split(text(raw), ","), lambda t: F.lower(ustrip(t)))
    return F.filter(pieces, lambda t: t != F.lit(""))


def norm_status(raw) -> Column:
    """Trimmed lower-case status, '' when blank."""
    return F.lower(ustrip(text(raw)))


def parse_decimal(raw) -> Column:
    """Plain decimal number as double, else null."""
    s = ustrip(text(raw))
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def parse_integer(raw) -> Column:
    """Whole integer (sign and digits only) as int, else null."""
    s = ustrip(text(raw))
    return F.when(s.rlike(PLAIN_INTEGER), s.try_cast("int"))


def file_extension(name) -> Column:
    """Lower-case text from the last '.' to the end, '' without a dot."""
    return F.lower(F.regexp_extract(text(name), r"(\.[^.]*)$", 1))


__all__ = [
    "CITY_ALIASES", "EMAIL_PATTERN", "VERIFIED_TRUE", "MONTHS",
    "norm_name", "norm_email", "norm_phone", "norm_city", "iso_date", "norm_date",
    "norm_ctc", "rate_parts", "norm_verified", "norm_skills", "norm_status",
    "parse_decimal", "parse_integer", "file_extension", "title_runs",
]
