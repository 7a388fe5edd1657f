"""Label and ticker normalisation."""

from __future__ import annotations

import functools
import re
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

_SNAKE = re.compile(r"[^a-z0-9]+")


@functools.lru_cache(maxsize=1)
def casefold_exceptions() -> tuple[tuple[str, str], ...]:
    """Characters whose full Unicode case folding differs from lower-casing in a
    way that changes a snake-case label (for example ``ß`` folds to ``ss`` and
    the ``ﬁ`` ligature to ``fi``).  Derived from the Unicode tables of the
    running Python rather than listed by hand.
    """
    found = []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        folded = ch.casefold()
        if folded == ch.lower():
            continue
        if _SNAKE.sub("_", folded) != _SNAKE.sub("_", ch.lower()):
            found.append((ch, folded))
    return tuple(found)


def casefold(c: Column) -> Column:
    """Full Unicode case folding as a JVM expression."""
    out = c
    for ch, folded in casefold_exceptions():
        out = F.replace(out, F.lit(ch), F.lit(folded))
    return F.lower(out)


def normalize_label(c: Column) -> Column:
    """Lower snake case: case folded, each run outside ``a-z0-9`` becomes one
    underscore, outer underscores removed.  Empty or null input gives null; a
    label of only symbols or spaces gives an empty string."""
    snake = F.regexp_replace(casefold(c), "[^a-z0-9]+", "_")
    trimmed = F.regexp_replace(snake, "^_+|_+$", "")
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(trimmed)


def normalize_ticker(c: Column) -> Column:
    """Class-share tickers from page form (``BRK.B``) to warehouse form (``BRK-B``)."""
    return F.translate(c, ".", "-")
