"""Winnowed fingerprints of texts as Spark column expressions.

The hashes of all runs of ``run`` words are computed by rolling polynomials.
In every window of ``window`` successive hashes the smallest is selected, the
rightmost of equal ones.  Any passage of ``run + window - 1`` words that two
texts share therefore gives both the same selected hash, at the position kept
with it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN = 4
WINDOW = 8

PRIME = (1 << 31) - 1
BASE = 1_000_003
PLACES = 1 << 32


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), lambda v: use(v))[0]


def _spans(values: Column, width: int, combine: Callable[[Column, Column, int], Column]) -> Column:
    """Combine every run of ``width`` (a power of two) elements by doubling; too short an array stays in parts."""
    step = 1
    while step < width:
        values = _let(values, partial(_doubled, step, combine))
        step *= 2
    return values


def _doubled(step: int, combine: Callable[[Column, Column, int], Column], values: Column) -> Column:
    more = F.size(values) - step
    pairs = F.zip_with(F.slice(values, 1, F.greatest(more, F.lit(0))), F.slice(values, step + 1, F.greatest(more, F.lit(0))),
                       lambda a, b: combine(a, b, step))
    return F.when(more > 0, pairs).otherwise(values)


def word_runs(text: Column, run: int = RUN) -> Column:
    """Hash below 2**31 of every run of ``run`` words, in text order."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(PRIME)))
    return _spans(hashes, run, lambda a, b, by: (a * pow(BASE, by, PRIME) + b) % PRIME)


def winnow(text: Column, *, run: int = RUN, window: int = WINDOW) -> Column:
    """Selected hashes with their positions, each as ``hash * 2**32 + (2**32 - 1 - position)``.

    A smaller number is a smaller hash or, among equal ones, a later position.
    A text with fewer runs than a window has a hash for each part of a window that
    it fills; a text without words or a null one has none.  ``run`` and ``window`` are powers of two.
    """
    placed = F.transform(word_runs(text, run), lambda h, i: h * PLACES + (PLACES - 1 - i))
    return F.array_distinct(_spans(placed, window, lambda a, b, by: F.least(a, b)))


def selected_hashes(fingerprint: Column) -> Column:
    """The distinct hashes of a winnowed fingerprint, without their positions."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, 32).cast("int")))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as ``hash@position`` entries in text order."""
    return F.array_join(F.transform(fingerprint, lambda x: F.concat(
        F.lower(F.hex(F.shiftright(x, 32))), F.lit("@"), (PLACES - 1 - x % PLACES).cast("string"))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of two hash sets that both hold, 0 to 1; two empty sets are alike."""
    shared = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - shared
    return F.when(union == 0, F.lit(1.0)).otherwise(shared / union)
