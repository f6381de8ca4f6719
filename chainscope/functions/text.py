"""Field access and value checks on comma-separated export lines and addresses.

Export lines carry no quoting: every comma separates two fields, and empty or
trailing fields count.  Checks are regular expressions followed by ``try_cast``
so that ANSI mode never raises on dirty text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or exponent number, e.g. 12, -3.5, .5, 1.3e9, 6.687e+00.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A calendar date written yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """All comma-separated fields, trailing empty ones included."""
    return F.split(_col(line), ",", -1)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split line, null when the line is shorter."""
    return F.get(fields, i)


def field_count(line: Column | str) -> Column:
    """Number of comma-separated fields: commas + 1."""
    c = _col(line)
    return (F.length(c) - F.length(F.regexp_replace(c, ",", "")) + 1).cast("int")


def trim_space(s: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, carriage returns, newlines)."""
    return F.regexp_replace(_col(s), r"^\s+|\s+$", "")


def is_finite_number(s: Column) -> Column:
    """True when ``s`` is a finite decimal or exponent number (already trimmed)."""
    d = s.try_cast("double")
    return (F.coalesce(s.rlike(NUMBER_PATTERN), F.lit(False))
            & d.isNotNull() & (F.abs(d) < F.lit(float("inf"))))


def is_integer(s: Column, type_name: str = "int") -> Column:
    """True when ``s`` is a whole number that fits ``type_name`` (already trimmed)."""
    return (F.coalesce(s.rlike(INTEGER_PATTERN), F.lit(False))
            & s.try_cast(type_name).isNotNull())


def is_iso_date(s: Column) -> Column:
    """True when ``s`` is a real calendar date written yyyy-MM-dd."""
    return (F.coalesce(s.rlike(ISO_DATE_PATTERN), F.lit(False))
            & s.try_cast("date").isNotNull())


def braced(address: str) -> str:
    """The stored form of a single address: wrapped in one pair of braces."""
    return "{" + address + "}"


def contains_address(address_field: Column | str, target: str) -> Column:
    """Address field contains ``{target}``: case-sensitive substring test.

    A multi-signature field ``{X,T}`` does not contain ``{T}``; ``{TT}`` does
    not contain ``{T}`` either.  Null fields give null, which a filter drops.
    Kept as a bare ``contains`` so Parquet can skip row groups on it.
    """
    return _col(address_field).contains(braced(target))


def strip_braces(address: Column | str) -> Column:
    """Remove one pair of surrounding braces when both are present."""
    c = _col(address)
    return F.when(c.startswith("{") & c.endswith("}") & (F.length(c) >= 2),
                  c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def add_braces(address: Column | str) -> Column:
    """Wrap an address in braces unless it already is."""
    c = _col(address)
    return F.when(c.startswith("{") & c.endswith("}") & (F.length(c) >= 2), c
                  ).otherwise(F.concat(F.lit("{"), c, F.lit("}")))
