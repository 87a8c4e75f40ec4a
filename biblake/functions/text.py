"""Column expressions for free text and string arrays."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
    trim,
)

COMMA_SEPARATOR = ", "

# Line break tokens allowed in the delimiter setting.
_LINE_BREAKS = {"cr": "\r", "lf": "\n"}


def delimiter_text(setting: str) -> str:
    """Convert a setting (``comma``, or a sequence of ``cr`` and ``lf``) to a delimiter string."""
    name = setting.lower()
    if name == "comma":
        return COMMA_SEPARATOR
    tokens = re.findall("|".join(_LINE_BREAKS), name)
    if not tokens or "".join(tokens) != name:
        raise ValueError(
            f"delimiter must be 'comma' or a run of 'cr' and 'lf', not {setting!r}"
        )
    return "".join(_LINE_BREAKS[token] for token in tokens)


def first_match(text: Column | str, pattern: str) -> Column:
    """Return the first regex match in ``text``, or null if there is none."""
    return get(regexp_extract_all(text, lit(pattern), 0), 0)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def distinct_values(values: Column | str) -> Column:
    """Deduplicate an array and drop nulls. A null array becomes empty."""
    return array_except(coalesce(values, array()), array(lit(None)))


def distinct_non_empty_values(values: Column | str) -> Column:
    """Deduplicate an array and drop nulls and empty strings. A null array becomes empty."""
    return array_remove(distinct_values(values), "")


def strip_markup(text: Column | str) -> Column:
    """Replace each markup tag, from ``<`` to the next ``>``, with a space."""
    # The second alternative keeps an unclosed "<" and the text after it, avoiding a rescan per "<".
    return regexp_replace(text, r"<[^>]*+>|(<[^>]*+)", " $1")


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    cleaned = regexp_replace(text, r"[^\p{L}\p{Nd}]+", " ")
    return array_remove(split(lower(cleaned), " "), "")


def normalize_tag(tag: Column | str) -> Column:
    """Lowercase and trim a tag, collapsing spaces, hyphens and underscores into single spaces."""
    return trim(regexp_replace(lower(tag), "[ _-]+", " "))


def publication_year(date: Column | str) -> Column:
    """Extract the first four-digit year (1000-2099) from a free-text date; null if there is none."""
    return first_match(date, r"(?<!\d)(?:1\d{3}|20\d{2})(?!\d)").cast("int")


def version_number(header: Column | str) -> Column:
    """Parse a version header as an int; null unless it consists of one to nine digits."""
    return first_match(header, r"\A\d{1,9}\z").cast("int")
