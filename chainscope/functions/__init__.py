"""Column expressions shared by the jobs: time, text fields and hashing.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from chainscope.functions.time import (
    SECONDS_PER_DAY,
    day_start_epoch,
    month_range_epochs,
    utc_day,
    utc_month,
    month_of_date,
    date_range_epochs,
)
from chainscope.functions.text import (
    add_braces,
    braced,
    contains_address,
    field,
    field_count,
    is_finite_number,
    is_integer,
    is_iso_date,
    split_fields,
    strip_braces,
    trim_space,
)
from chainscope.functions.hashing import md5_bucket

__all__ = [
    "SECONDS_PER_DAY",
    "add_braces",
    "braced",
    "contains_address",
    "date_range_epochs",
    "day_start_epoch",
    "field",
    "field_count",
    "is_finite_number",
    "is_integer",
    "is_iso_date",
    "md5_bucket",
    "month_of_date",
    "month_range_epochs",
    "split_fields",
    "strip_braces",
    "trim_space",
    "utc_day",
    "utc_month",
]
