"""Generate a small random dataset with frequent data quality issues.

All content is synthetic, including the malformed JSON. Values are sampled from small pools to
produce key collisions across libraries, dangling or cyclic parent references, and frequent ties.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from itertools import count

from tests.folders import Tables

_START = datetime(2025, 3, 8, 23, 0)
_TAGS = ["to read", "To-Read", "to_read ", "a", "b", "c", "d"]
_TAGS += ["É", "é", "😀", "\uffff", "-", "0", ""]
_CREATORS = [f"{last}, {first}" for last in "PQRSTUV" for first in ("Ann", "A.", "Bo")]
_CREATORS += ["Lab", ""]
_TITLES = [None, "", "a b", "To read <b>c</b> a<d", "é d d", "0", "b, c & d"]
_DOIS = [None, "", "none", "10.1/A", "10.1/a x", "https://doi.org/10.1/b"]
_DOIS += ["10.1/É", "10.1/c", "10.1/d"]
_DATES = [None, "", "c1998", "19980412", "0999 2001", "1998-1999", "2100", "2020-02-02"]
_EXTRAS = [
    None,
    "",
    "plain",
    "PMID: 1",
    "pmid:\u00a02 x\r\nPMCID: PMC1",
    "PMID: 3\nPMID:4\n PMID: 5",
    "PMID:\n6",
    "PMCID:\thttp://example.org/7",
    "x\rPMID: 8",
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "[]",
    "<html>",
    '{"key":',
    '{"a":1} x',
    '{"a":1}{"b":2}',
    "null",
    "{'a':1}",
]
_BLANKS = [None, "", False, 0]
_TEXT_MEMBERS = (
    "title caseName subject volume place type genre filename linkMode note contentType url "
    "abstractNote shortTitle doi unheardOf"
).split()


class MessyTables:
    """Random test table generator. Output is deterministic for a given seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.tables = Tables()
        self.record_ids = count(1)
        self.pull_ids = count(1)
        self.libraries = [
            f"/{kind}/{n}" for kind in ("users", "groups") for n in range(1, 11)
        ]
        self.libraries.append("/groups/1234567890123")
        self.collection_keys = [f"C{n}" for n in range(14)] + ["", "COLLECTION9"]
        self.keys = {
            library: [f"K{i}{suffix}" for suffix in "ABCDEF12"]
            for i, library in enumerate(self.libraries)
        }

    def build(self) -> Tables:
        """Generate all tables except the field list."""
        for library in self.libraries:
            self._login(library)
            cursor = self._state(library) if self._chance(0.85) else 0
            self._pull(library, 0, self._pick([0, 2, 50]))
            for _ in range(self.random.randrange(4)):
                head_version = cursor + self._pick([0, 1, 1, 3, 70_000])
                self._pull(library, cursor, head_version)
                cursor = head_version if self._chance(0.8) else cursor
        for name, rows in self.tables.items():
            if name not in (
                "api_pulls",
                "stored_libraries",
                "stored_items",
                "stored_collections",
            ):
                rows += self.random.sample(rows, len(rows) // 8)
            self.random.shuffle(rows)
        return self.tables

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _pick(self, pool):
        return self.random.choice(pool)

    def _some(self, pool, max_size: int) -> list:
        return self.random.choices(pool, k=self.random.randrange(max_size + 1))

    def _list(self, pool, max_size: int) -> list | None:
        return None if self._chance(0.1) else self._some([*pool, None], max_size)

    def _time(self) -> datetime:
        minutes = self._pick([0, 10, 30, 40, 60, 180, 200, 27 * 1440, 28 * 1440])
        return _START + timedelta(minutes=minutes, microseconds=self._pick([0, 0, 1]))

    def _key(self, library: str, cross_library_rate: float = 0.05) -> str:
        owner = (
            self._pick(self.libraries[:4])
            if self._chance(cross_library_rate)
            else library
        )
        return "KEYTOOLONG" if self._chance(0.005) else self._pick(self.keys[owner])

    def _login(self, library: str) -> None:
        _, kind, owner_id = library.split("/")
        for _ in range(2):
            if kind == "users":
                granted, denied = (
                    {"user": {"library": flag}} for flag in (True, False)
                )
                body = {
                    "userID": int(owner_id),
                    "access": self._pick([granted] * 4 + [{}, denied]),
                }
            else:
                body = {
                    "id": self._pick([int(owner_id)] * 5 + [owner_id, 1.5]),
                    "data": {"name": self._pick(["Lab", "lab ", "Zoo", None])},
                }
            self.tables.add(
                "api_accounts" if kind == "users" else "api_groups",
                account_id=self._pick([1, 2, 3]),
                fetched_at=self._pick([_START, _START + timedelta(microseconds=1)]),
                payload=self._payload(body),
            )

    def _state(self, library: str) -> int:
        cursor = self._pick([1, 5, 70_000])
        if self._chance(0.9):
            name = self._pick(["Old", "Lab"])
            self.tables.add(
                "stored_libraries", library, library_name=name, cursor_version=cursor
            )
        for key in self.keys[library]:
            self._stored_item(library, key)
        for key in self.random.sample(
            self.collection_keys, self._pick([0, 0, 1, 2, 5])
        ):
            self.tables.add(
                "stored_collections",
                library,
                collection_key=key,
                parent_collection=(
                    None if self._chance(0.4) else self._pick(self.collection_keys)
                ),
                collection_name=self._pick(["Top", "A, B", "", " x", None]),
            )
        versions = [0, 1, 5, 65_535, 65_536, 70_000, 200_000]
        for _ in range(self.random.randrange(8)):
            self.tables.add(
                "stored_history",
                library,
                synced=None if self._chance(0.15) else self._time(),
                version_from=self._pick(versions),
                version_to=self._pick(versions),
                modified=self._some([*self.keys[library][:4], "GONE", None], 4),
                deleted={
                    "items": self._list([*self.keys[library][:4], "GONE"], 2),
                    "tags": ["a"],
                },
            )
        return cursor

    def _stored_item(self, library: str, key: str) -> None:
        item_type = self._pick(
            ["book"] * 4 + ["case", "case", "note", "note", "attachment", None]
        )
        has_parent = self._chance(0.9 if item_type in ("note", "attachment") else 0.1)
        self.tables.add(
            "stored_items",
            library,
            item_key=key,
            parent_item=self._key(library) if has_parent else None,
            deleted=self._chance(0.1),
            item_type=item_type,
            creators=self._list(_CREATORS, 2),
            collections=self._list(self.collection_keys, 4),
            tags=self._list(_TAGS, 4),
            automatic_tags=self._list(_TAGS[2:8], 6),
            title=self._pick(_TITLES),
            abstract_note=self._pick(_TITLES),
            publication_title=self._pick([None, "", "J", "K"]),
            type=self._pick([None, "application/pdf"]),
            archive_location=self._pick([None, "imported_file", "linked_url"]),
            date=self._pick(_DATES),
            doi=self._pick(_DOIS),
            extra=self._pick(_EXTRAS) if self._chance(0.1) else None,
        )

    def _pull(self, library: str, since_version: int, head_version: int) -> None:
        pull_id = next(self.pull_ids)
        header = (
            self._pick([None, "", "x", f"{head_version}\n"])
            if self._chance(0.05)
            else str(head_version)
        )
        if self._chance(0.97):
            self.tables.add(
                "api_pulls",
                library,
                pull_id=pull_id,
                since_version=since_version,
                head_version=header,
                started_at=self._time(),
            )

        def add_response(table: str, body: dict, **columns) -> None:
            mismatched_headers = [None, f"0{head_version}"]
            self.tables.add(
                table,
                self._pick(self.libraries) if self._chance(0.02) else library,
                record_id=next(self.record_ids),
                pull_id=pull_id,
                last_modified_version=(
                    self._pick(mismatched_headers) if self._chance(0.003) else header
                ),
                fetched_at=self._time(),
                payload=self._payload(body),
                **columns,
            )

        keys = [self._key(library, 0.25) for _ in range(self._pick([0, 2, 6, 24]))]
        collections = self._some(self.collection_keys, 3)
        pages = [("items", keys[:9]), ("items", keys[7:]), ("collections", collections)]
        for kind, page_keys in pages:
            versions = {
                key: self._pick([1, 2, 2, 2, "2", None, 1.5]) for key in page_keys
            }
            add_response("api_listings", versions, listing_kind=kind)
        deleted_keys = [self._key(library, 0.5), "GONE", None]
        deletions = {
            "items": self._list(deleted_keys, 2),
            "tags": self._list(_TAGS, 3),
            "searches": ["S"],
        }
        add_response(
            "api_listings",
            deletions,
            listing_kind=self._pick(["deleted"] * 9 + ["other"]),
        )
        for key in [*keys, self._key(library)]:
            body = self._item(library)
            add_response(
                "api_items",
                body,
                item_key=key,
                item_version=self._pick([1, 2, head_version]),
            )
        for key in [*collections, self._pick(self.collection_keys)]:
            parent = self._pick(
                _BLANKS if self._chance(0.6) else [*self.collection_keys, "false"]
            )
            body = {
                "name": self._pick(["Top", "New", "", None]),
                "parentCollection": parent,
            }
            add_response(
                "api_collections",
                body,
                collection_key=key,
                collection_version=self._pick([1, 2]),
            )

    def _item(self, library: str) -> dict:
        def make_creator() -> dict:
            name_fields = self._some(["name", "lastName", "firstName"], 3)
            return {field: self._pick(["P", "Ann", "", None]) for field in name_fields}

        def make_tag() -> dict:
            return {
                "tag": self._pick([*_TAGS, None]),
                "type": self._pick([0, 1, 1, "1", None]),
            }

        modified_at = self._time().strftime("%Y-%m-%dT%H:%M:%SZ")
        body = {
            "itemType": self._pick(
                ["book"] * 5 + ["note", "attachment", "annotation", "", None]
            ),
            "parentItem": self._pick([self._key(library, 0.02), False]),
            "deleted": (
                self._pick([1, True, "0"])
                if self._chance(0.15)
                else self._pick(_BLANKS)
            ),
            "creators": self._pick([[make_creator(), make_creator()], [], None]),
            "tags": self._pick(
                [[make_tag() for _ in range(4)], [make_tag()], None, False]
            ),
            "collections": self._list(self.collection_keys, 2),
            "DOI": self._pick(_DOIS),
            "extra": self._pick(_EXTRAS),
            "dateModified": self._pick(
                [modified_at] * 6 + ["", "2025-02-30T00:00:00Z", modified_at[:-1]]
            ),
        }
        for field in self._some(_TEXT_MEMBERS, 8):
            body[field] = self._pick([*_BLANKS, "0", "false", 7, True, " x ", field])
        if self._chance(0.005):
            body["itemType"] = "aTypeOfMoreThanTwentyLetters"
        return {name: value for name, value in body.items() if self._chance(0.9)}

    def _payload(self, body: dict) -> str | None:
        return (
            self._pick(_MALFORMED_PAYLOADS) if self._chance(0.05) else json.dumps(body)
        )
