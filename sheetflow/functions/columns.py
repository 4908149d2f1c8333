"""Column expressions that stay in the JVM (whole-stage codegen, no Python).

Each function takes and returns a :class:`pyspark.sql.Column`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits, optional point and digits, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# ISO date, optionally followed by a time of day.
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"
# Day/month/year with one or two digit day and month and a four digit year.
DAY_MONTH_YEAR_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Price-workbook links of the surveyed years, matched on the raw href ignoring case.
PRICE_LINK_PATTERN = r"(?i)resumo_semanal_lpc_(2022|2023).*\.xlsx$"
# Survey years looked for anywhere in a raw href.
LINK_YEAR_PATTERN = r"2022|2023"
# Leading and trailing white space, Unicode-aware (tabs, newlines, no-break spaces).
EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(c: Column) -> Column:
    return F.regexp_replace(c, EDGE_SPACE, "")


def number_or_null(c: Column) -> Column:
    """Plain decimal text as double; anything else (``-``, ``5,49``, ``R$ 5``) null."""
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def day_month_year_date(c: Column) -> Column:
    """``d/M/yyyy`` text as a date when it names a real calendar day, else null."""
    return F.when(c.rlike(DAY_MONTH_YEAR_PATTERN),
                  F.call_function("try_to_date", c, F.lit("d/M/yyyy")))


def timestamp_or_null(c: Column) -> Column:
    """ISO text (optionally with a time), else ``d/M/yyyy`` at midnight, else null; no zone."""
    iso = F.when(c.rlike(ISO_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))
    return F.coalesce(iso, day_month_year_date(c).cast("timestamp_ntz"))


def iso_date_text(c: Column, keep_other: bool = True) -> Column:
    """``d/M/yyyy`` text rewritten as ``yyyy-MM-dd``; other text kept (or nulled)."""
    iso = F.date_format(day_month_year_date(c), "yyyy-MM-dd")
    return F.coalesce(iso, c) if keep_other else iso


def labelled_value(c: Column, sep: str = ": ") -> Column:
    """Second field of ``label<sep>value<sep>...``, trimmed; null without the separator."""
    return strip_space(F.get(F.split(c, _regex_literal(sep)), 1))


def date_key(c: Column) -> Column:
    """``d/m/yyyy`` parts reordered to ``yyyymmdd`` as written (no padding); else null."""
    parts = F.split(c, "/")
    return F.when(F.size(parts) == 3,
                  F.concat(F.get(parts, 2), F.get(parts, 1), F.get(parts, 0)))


def dated_url(key: Column, prefix: str, suffix: str) -> Column:
    return F.concat(F.lit(prefix), key, F.lit(suffix))


def url_basename(c: Column) -> Column:
    """Text after the last ``/``; query and fragment kept, no percent-decoding."""
    return F.substring_index(c, "/", -1)


def url_host(c: Column) -> Column:
    """Lower-cased authority of an absolute URL, null when it has none."""
    host = F.regexp_extract(c, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    return F.lower(F.nullif(host, F.lit("")))


def link_year(href: Column) -> Column:
    """Leftmost survey year anywhere in the raw href, as text."""
    return F.regexp_substr(href, F.lit(LINK_YEAR_PATTERN))


def is_price_link(href: Column) -> Column:
    return href.rlike(PRICE_LINK_PATTERN)


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)
