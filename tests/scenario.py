"""Builders for small sync test scenarios. All libraries and items are synthetic."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import count

from tests.folders import Tables

NOON = datetime(2025, 3, 1, 12)


class Scenario(Tables):
    """Test tables with helpers for adding related rows. Libraries are identified by group ID."""

    def __init__(self, first_id: int = 1):
        super().__init__()
        self._ids = count(first_id)

    def library(
        self, group_id: int, cursor: int | None = None, accessible: bool = True
    ) -> None:
        """Add a library named ``Old <group_id>`` in the state and ``New <group_id>`` in the API."""
        if cursor is not None:
            name = f"Old {group_id}"
            self.add(
                "stored_libraries",
                prefix(group_id),
                library_name=name,
                cursor_version=cursor,
            )
        if accessible:
            payload = json.dumps({"id": group_id, "data": {"name": f"New {group_id}"}})
            self.add("api_groups", account_id=1, fetched_at=NOON, payload=payload)

    def item(self, group_id: int, key: str, item_type: str = "book", **columns) -> None:
        """Add a row to ``stored_items``."""
        columns = {"deleted": False, **columns}
        self.add(
            "stored_items",
            prefix(group_id),
            item_key=key,
            item_type=item_type,
            **columns,
        )

    def pull(
        self,
        group_id: int,
        since_version: int,
        head_version: int,
        items: Mapping[str, dict] | None = None,
        collections: Mapping[str, dict] | None = None,
        deleted: Sequence[str] = (),
        torn: bool = False,
    ) -> None:
        """Add an API pull with listings and fetched records for the given payloads."""
        pull_keys = {"library": prefix(group_id), "pull_id": next(self._ids)}
        self.add(
            "api_pulls",
            **pull_keys,
            since_version=since_version,
            head_version=str(head_version),
            started_at=NOON,
        )

        def add_record(
            table: str, body: dict, version: int = head_version, **columns
        ) -> None:
            columns |= {
                "last_modified_version": str(version),
                "payload": json.dumps(body),
            }
            self.add(
                table,
                **pull_keys,
                record_id=next(self._ids),
                fetched_at=NOON,
                **columns,
            )

        add_record(
            "api_listings",
            {"items": list(deleted)},
            head_version + torn,
            listing_kind="deleted",
        )
        for kind, bodies in (("item", items or {}), ("collection", collections or {})):
            add_record(
                "api_listings",
                dict.fromkeys(bodies, head_version),
                listing_kind=f"{kind}s",
            )
            for key, body in bodies.items():
                add_record(
                    f"api_{kind}s",
                    body,
                    **{f"{kind}_key": key, f"{kind}_version": head_version},
                )


def prefix(group_id: int) -> str:
    """Return the library prefix for a group ID."""
    return f"/groups/{group_id}"


def book(title: str = "", **fields) -> dict:
    """Build the API payload for a book."""
    return {"itemType": "book", "title": title, **fields}


def note(parent_key: str, text: str = "") -> dict:
    """Build the API payload for a child note."""
    return {"itemType": "note", "parentItem": parent_key, "note": text}
