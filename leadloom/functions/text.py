"""Text normalization, join keys and metrics. Whitespace means U+0009 to U+000D and U+0020 throughout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = "\t\n\v\f\r "


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase ``text`` for comparing manually entered values."""
    return F.lower(trim_whitespace(text))


def join_key(text: Column | str) -> Column:
    """Lowercase ``text`` and remove spaces, so ``AX Pro`` matches ``axpro``. Tabs and punctuation are preserved."""
    return F.lower(F.replace(text, F.lit(" "), F.lit("")))


def name_key(text: Column | str) -> Column:
    """Lowercase and trim ``text``, collapsing each run of whitespace to a single space."""
    return F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))


def sentence_count(text: Column | str) -> Column:
    """Count sentences, each ending at ``.``, ``?`` or ``!`` followed by whitespace, or at the end of the text."""
    boundary_count = F.regexp_count(text, F.lit(r"[.?!]\s++(?=\S)"))
    return F.rlike(text, F.lit(r"\S")).cast("int") + boundary_count
