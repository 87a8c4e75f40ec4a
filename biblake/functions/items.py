"""Column expressions for array fields in item payloads and for rows of the item table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    concat_ws,
    isnotnull,
    struct,
    transform,
)

from biblake.functions.payloads import (
    variant_to_array,
    truthy_text_or_null,
    variant_to_long,
)
from biblake.schemas import CHILD_TYPES, ITEM_STRUCTURE

# The API's type code for tags that were imported rather than entered manually.
AUTOMATIC_TAG_TYPE = 1


def parse_tags(tags: Column) -> Column:
    """Parse a payload's tags into structs with a ``text`` field and an ``automatic`` flag."""
    return transform(
        variant_to_array(tags, "struct<tag: string, type: variant>"),
        lambda tag: struct(
            tag["tag"].alias("text"),
            variant_to_long(tag["type"])
            .eqNullSafe(AUTOMATIC_TAG_TYPE)
            .alias("automatic"),
        ),
    )


def extract_tag_texts(tags: Column | str, automatic: bool) -> Column:
    """Return the sorted automatic or manual tag texts from the output of ``parse_tags``.

    Duplicates are kept and nulls sort last.
    """
    return array_sort(F.filter(tags, lambda tag: tag["automatic"] == automatic)["text"])


def extract_creator_names(creators: Column) -> Column:
    """Return a payload's creators in order, formatted as ``Last, First`` or as a single name."""
    name_fields = ("name", "lastName", "firstName")
    schema = ", ".join(f"{field}: variant" for field in name_fields)
    return transform(
        variant_to_array(creators, f"struct<{schema}>"),
        lambda creator: concat_ws(
            ", ", *(truthy_text_or_null(creator[field]) for field in name_fields)
        ),
    )


def is_work() -> Column:
    """Check whether an item is a work: not deleted, of non-null type, not an attachment or note."""
    return ~col("deleted") & ~col("item_type").isin(*CHILD_TYPES)


def is_active_child(item_type: str) -> Column:
    """Check whether an item has the given type, has a parent and is not deleted."""
    return ~col("deleted") & (col("item_type") == item_type) & isnotnull("parent_item")


def get_field_columns(items: DataFrame) -> list[str]:
    """Return the names of the item table columns that hold bibliographic fields."""
    return [column for column in items.columns if column not in ITEM_STRUCTURE]
