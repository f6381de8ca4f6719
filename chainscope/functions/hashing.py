"""Hashes: buckets for repeatable train/test splits, and short keys for long texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(date: Column | str) -> Column:
    """First 8 hex digits of md5('yyyy-MM-dd') read as an unsigned integer.

    Unlike ``randomSplit`` this does not depend on partitioning or seeds.
    """
    c = F.col(date) if isinstance(date, str) else date
    text = c.cast("date").cast("string")
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def short_key(text: Column | str) -> Column:
    """16 bytes that stand for a text in joins and groups; null stays null.

    They are half of its SHA-256, so that among ten billion texts two have the
    same key with a chance below 1e-18.
    """
    return F.substring(F.unhex(F.sha2(F.col(text) if isinstance(text, str) else text, 256)), 1, 16)
