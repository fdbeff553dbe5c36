"""Word arrays and rolling hashes as column expressions."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, also where the body uses it for every array element."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def letter_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, lower-cased; null has none."""
    found = F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(found, "")


def positions(last: Column) -> Column:
    """1, 2, ... up to `last`; empty if that is below 1."""
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def over_runs(values: Column, size: int, combine: Callable[..., Column]) -> Column:
    """`combine` of every `size` neighbouring values, by position."""
    runs = F.transform(values, lambda x, i: combine(x, *(F.get(values, i + j) for j in range(1, size))))
    return F.slice(runs, F.lit(1), F.greatest(F.size(values) - (size - 1), F.lit(0)))


def gram_hashes(words: Column, size: int) -> Column:
    """Hash of every run of `size` words, by position."""
    return over_runs(words, size, F.xxhash64)
