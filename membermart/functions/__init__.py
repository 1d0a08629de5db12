"""Scalar Column functions: masking, code decoding, money and date parsing, keys.

All are compositions of Spark built-ins, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The end date of a version that is still open.
OPEN_END = datetime.date(9999, 12, 31)

# Registration channel codes and their names; anything else decodes to OTHER.
REGSOURCE_NAMES = {"1": "PC", "2": "MOBILE", "3": "APP", "4": "WECHAT"}
REGSOURCE_DEFAULT = "OTHER"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_phone(c) -> Column:
    """First 3 characters, five stars, then everything from the 9th character.

    Characters are code points. Null stays null.
    """
    c = _col(c)
    return F.concat(F.substring(c, 1, 3), F.lit("*****"), F.substring(c, 9, 2147483647))


def mask_name(c) -> Column:
    """First character followed by 'XX'; null stays null."""
    c = _col(c)
    return F.concat(F.substring(c, 1, 1), F.lit("XX"))


def redact(c=None) -> Column:
    """Six stars whatever the input, null included."""
    return F.lit("******")


def decode_code(c, mapping: dict | None = None, default: str = REGSOURCE_DEFAULT) -> Column:
    """Decode a code column by exact text match; unmatched values and null give default."""
    c = _col(c)
    mapping = REGSOURCE_NAMES if mapping is None else mapping
    expr = None
    for code, name in mapping.items():
        expr = F.when(c == F.lit(code), F.lit(name)) if expr is None else expr.when(
            c == F.lit(code), F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def parse_money(c, precision: int = 10, scale: int = 4) -> Column:
    """Money text to decimal(precision, scale).

    Surrounding white space is ignored and values round half away from zero;
    text that is not a number, or does not fit, becomes null.
    """
    return _col(c).try_cast(f"decimal({precision},{scale})")


def parse_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date with the given pattern; unparsable text becomes null."""
    return F.try_to_date(_col(c), fmt)


def load_day(c) -> Column:
    """A yyyyMMdd load date as a DATE."""
    return parse_date(c, "yyyyMMdd")


def reformat_date(c, src: str = "yyyyMMdd", dst: str = "yyyy-MM-dd") -> Column:
    """Re-format date text from pattern src to pattern dst; invalid dates give null."""
    return F.date_format(parse_date(c, src), dst)


def make_key(*cols) -> Column:
    """Join key parts with '_', writing a null part as the text 'null'."""
    return F.concat_ws("_", *[F.coalesce(_col(c), F.lit("null")) for c in cols])


def split_key(c, i: int) -> Column:
    """Part i (from 0) of a key split at every '_'; null when absent."""
    return F.get(F.split(_col(c), "_"), i)


def json_field(c, key: str) -> Column:
    """One field of a JSON object as text; unquoted field names are allowed."""
    parsed = F.from_json(_col(c), "map<string,string>", {"allowUnquotedFieldNames": "true"})
    return parsed.getItem(key)


def day_start_micros(load_date) -> Column:
    """Microseconds since the epoch of 00:00 UTC on a yyyyMMdd load date."""
    return F.unix_date(load_day(load_date)).cast("bigint") * F.lit(86_400_000_000)


def hours_after_load_day(landed_at, load_date) -> Column:
    """Hours from 00:00 UTC of the load date to an instant, as a double."""
    return (F.unix_micros(_col(landed_at)) - day_start_micros(load_date)) / F.lit(3_600_000_000.0)


def is_late(landed_at, load_date, days: int = 2) -> Column:
    """True when a row landed at or after 00:00 UTC `days` days after its load date."""
    return F.unix_micros(_col(landed_at)) >= (
        day_start_micros(load_date) + F.lit(days * 86_400_000_000))
