"""Configuration options for a sync."""

from __future__ import annotations

from dataclasses import dataclass

from biblake.functions.text import delimiter_text

_MAX_INT32 = 2**31 - 1


@dataclass(frozen=True)
class Settings:
    """Sync options, validated on construction.

    Attributes:
        reset: Discard all synced state and load every library from version 0.
        limit: Maximum number of changed items per pull; 0 means no limit. The cursor still
            advances to the pull's head, so the rest are skipped until they change or a reset.
        catch_up: Keep applying pulls until no library advances, instead of one per library.
        widen: Add a column for each API field that is missing from the item table.
        delimiter: Automatic tag separator in views: ``comma``, or a sequence of ``cr`` and ``lf``.
        lookup_columns: Additional view columns to optimize for lookups by value.
    """

    reset: bool = False
    limit: int = 0
    catch_up: bool = False
    widen: bool = False
    delimiter: str = "comma"
    lookup_columns: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not isinstance(self.limit, int) or not 0 <= self.limit <= _MAX_INT32:
            raise ValueError(
                f"limit must be a whole number from 0 to {_MAX_INT32}: {self.limit}"
            )
        delimiter_text(self.delimiter)
