"""Column expressions for cleaning raw arrival, airport and temperature values.

All are native Spark expressions (no Python UDFs) and are safe under ANSI mode: malformed
input gives null instead of raising.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SAS_EPOCH = _dt.date(1960, 1, 1)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_item(c: Column | str, sep: str, i: int) -> Column:
    """The i-th (0-based) part of ``c`` split on the literal ``sep``; null when missing."""
    return F.get(F.split(_c(c), _regex_literal(sep)), i)


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in s)


def region_state(iso_region: Column | str) -> Column:
    """State part of ``US-MI`` style regions: 'US-MI' -> 'MI', 'US-U-A' -> 'U', 'US' -> null."""
    return split_item(iso_region, "-", 1)


def coordinate_parts(coordinates: Column | str) -> tuple[Column, Column]:
    """(longitude, latitude) as doubles from ``'<lon>, <lat>'``; missing or non-numeric parts give null."""
    def number(part: Column) -> Column:  # a cast alone would accept suffixes such as 40.5d
        return F.when(part.rlike(r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"), part.try_cast("double"))

    c = _c(coordinates)
    return number(split_item(c, ", ", 0)), number(split_item(c, ", ", 1))


def signed_degrees(c: Column | str, negative_letter: str) -> Column:
    """'40.07N' -> 40.07, '100.53W' -> -100.53 (negative for ``negative_letter``).

    Text other than digits with one decimal point followed by N, S, E or W gives null.
    """
    col = _c(c)
    number = F.regexp_extract(col, r"^([0-9]+\.[0-9]+)[NSEW]$", 1)
    value = F.when(number != "", number.try_cast("double"))
    return F.when(col.endswith(negative_letter), -value).otherwise(value)


def sas_day(c: Column | str) -> Column:
    """1960-01-01 plus a day count truncated toward zero; null, NaN or overflow give null."""
    return F.date_add(F.lit(SAS_EPOCH), _c(c).try_cast("int"))


def sas_timestamp(c: Column | str) -> Column:
    """``sas_day`` at midnight, as a zone-less timestamp."""
    return sas_day(c).cast("timestamp_ntz")


def compact_date(c: Column | str, fmt: str) -> Column:
    """Date from exactly eight digits in ``fmt`` ('MMddyyyy' or 'yyyyMMdd'); anything else, or an impossible date, gives null."""
    col = _c(c)
    return F.when(col.rlike("^[0-9]{8}$"), F.try_to_timestamp(col, F.lit(fmt)).cast("date"))


def deadline_timestamp(c: Column | str) -> Column:
    """Admitted-until text ``MMddyyyy`` at midnight; 'D/S' and junk give null."""
    return compact_date(c, "MMddyyyy").cast("timestamp_ntz")


def file_month(source_file: Column | str) -> Column:
    """File month token between 'i94_' and '_sub' of a monthly file name ('i94_apr16_sub.sas7bdat' -> 'apr16')."""
    return F.nullif(F.regexp_extract(_c(source_file), r"i94_(.*?)_sub", 1), F.lit(""))


def month_token(d: Column | str) -> Column:
    """2016-04-01 -> 'apr16'."""
    return F.lower(F.date_format(_c(d), "MMMyy"))


def month_start(token: Column | str) -> Column:
    """First day of a month token ('apr16' -> 2016-04-01); null when the token is not a month."""
    t = _c(token)
    return F.try_to_timestamp(F.initcap(t), F.lit("MMMyy")).cast("date")


def month_index(token: Column | str) -> Column:
    """Months since year 0 for a token, so tokens sort and subtract in calendar order."""
    d = month_start(token)
    return F.year(d) * 12 + F.month(d) - 1


def to_int(c: Column | str) -> Column:
    """32-bit integer truncated toward zero; null, NaN or out of range give null."""
    return _c(c).try_cast("int")


def to_long(c: Column | str) -> Column:
    """64-bit integer truncated toward zero; null, NaN or out of range give null."""
    return _c(c).try_cast("bigint")


def recode_gender(c: Column | str) -> Column:
    """'X' becomes 'O'; every other value, 'x' and null included, passes unchanged."""
    col = _c(c)
    return F.when(col == "X", F.lit("O")).otherwise(col)


def key_encoding(*cols: Column | str) -> Column:
    """Unambiguous text of a tuple: each part as ``<length>:<value>``, a null part as ``~``."""
    parts = [F.coalesce(F.concat(F.length(_c(x)).cast("string"), F.lit(":"), _c(x)), F.lit("~"))
             for x in cols]
    return F.concat(*parts)


def surrogate_key(*cols: Column | str) -> Column:
    """Stable 64-bit id of a natural key: the first 60 bits of the MD5 of ``key_encoding``.

    It depends only on the values, never on partitioning or run; callers check uniqueness.
    """
    return F.conv(F.substring(F.md5(key_encoding(*cols)), 1, 15), 16, 10).cast("bigint")


def round_half_even(c: Column | str, scale: int = 2) -> Column:
    """Round with halves to even (2.125 -> 2.12)."""
    return F.bround(_c(c), scale)


ARRIVAL_MODES = {1: "Air", 2: "Sea", 3: "Land", 9: "Not reported"}  # i94mode codes
VISA_CATEGORIES = {1: "Business", 2: "Pleasure", 3: "Student"}  # i94visa codes


def code_label(c: Column | str, labels: dict[int, str], default: str) -> Column:
    """Label of a numeric code from a small fixed mapping; other values and null give ``default``."""
    col = _c(c)
    expr = None
    for k, v in labels.items():
        expr = (F.when(col == k, F.lit(v)) if expr is None else expr.when(col == k, F.lit(v)))
    return expr.otherwise(F.lit(default))
