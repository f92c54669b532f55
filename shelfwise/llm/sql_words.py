"""Words of a text column as DataFrame expressions, for operators without Python on the executors."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case; none for null."""
    low = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(low, SEPARATORS), "")


def run_hash(hashes: str, start: Column, n: int) -> Column:
    """Hash of n consecutive entries of an array of hashes, from 0-based `start`."""
    return F.xxhash64(F.slice(hashes, start + 1, n))
