"""Normalize titles and creator names for matching."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    call_function,
    coalesce,
    flatten,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

# Maps each lowercase accented letter in the Unicode Latin blocks to its NFD base letter.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and strip accents and punctuation. Return null if no words remain."""
    unaccented = translate(
        lower(text), "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    cleaned = regexp_replace(
        regexp_replace(unaccented, r"\p{M}+", ""), r"[^\p{L}\p{N}]+", " "
    )
    return nullif(trim(cleaned), lit(""))


def surname(creator: Column | str) -> Column:
    """Return the normalized surname from ``Last, First``, or the whole name if it has no comma."""
    return normalize_text(substring_index(creator, ",", 1))


def given_names(creator: Column | str) -> Column:
    """Return the normalized given names from ``Last, First M.``; empty for a single name."""
    given = regexp_extract(creator, r",\s*(.*)", 1)
    # Initials are also written without periods, as in "Tolkien, JRR".
    split_initials = when(
        given.rlike(r"^\p{Lu}{2,3}$"), regexp_replace(given, ".", "$0 ")
    )
    return coalesce(normalize_text(split_initials.otherwise(given)), lit(""))


def short_forms(given: Column | str) -> Column:
    """Return the abbreviated forms of ``given_names``, excluding the full form.

    Trailing names may be dropped, and all names, or all but the first, may be reduced to initials.
    """

    def abbreviate(prefix: Column) -> Column:
        return array(
            prefix,
            *(
                regexp_replace(prefix, rf"({separator}\S)\S+", "$1")
                for separator in ("", " ")
            ),
        )

    prefixes = transform(
        split(given, " "),
        lambda _, i: call_function("substring_index", given, lit(" "), i + 1),
    )
    return array_except(flatten(transform(prefixes, abbreviate)), array(given))
