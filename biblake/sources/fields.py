"""Read the API's item field list, which determines the columns of the item table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from biblake.schemas import STANDARD_FIELDS, column_name

# The field list is schema metadata collected to the driver; a longer list is an ingestion error.
MAX_FIELD_NAMES = 10_000


@dataclass(frozen=True)
class Field:
    """A bibliographic field and its type-specific aliases, highest priority first."""

    name: str
    aliases: tuple[str, ...] = ()

    @property
    def column(self) -> str:
        """The field's column name in the item table."""
        return column_name(self.name)


def read_fields(field_list: DataFrame) -> list[Field]:
    """Return the base fields, ordered by where the API first lists each field or an alias of it."""
    rows = field_list.orderBy("list_order", "base_field").take(MAX_FIELD_NAMES + 1)
    if len(rows) > MAX_FIELD_NAMES:
        raise ValueError(f"the field list has more than {MAX_FIELD_NAMES} names")
    aliases = {row.base_field: [] for row in rows}
    for row in sorted(rows, key=lambda row: (-row.alias_rank, row.field_name)):
        if row.field_name != row.base_field:
            aliases[row.base_field].append(row.field_name)
    return [Field(name, tuple(alias_names)) for name, alias_names in aliases.items()]


def resolve_fields(
    columns: Iterable[str], api_fields: list[Field], widen: bool = False
) -> list[Field]:
    """Map ``columns`` to their fields, appending the remaining API fields if ``widen`` is set."""
    fields_by_column = {
        field.column: field for field in [*map(Field, STANDARD_FIELDS), *api_fields]
    }
    output_columns = [*columns, *(field.column for field in api_fields if widen)]
    return [
        fields_by_column.get(column, Field(column))
        for column in dict.fromkeys(output_columns)
    ]
