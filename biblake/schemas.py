"""Schema definitions for the landed API responses and the synced state."""

from __future__ import annotations

import re

LIBRARY = "user_or_group_prefix"

# Item types that belong to a parent item instead of describing a work.
CHILD_TYPES = ("attachment", "note")

# Maximum value lengths that the state tables accept.
MAX_KEY_LENGTH = 8
MAX_TYPE_LENGTH = 20
MAX_PREFIX_LENGTH = 20

# The arrays in a deletion listing, in the order the history table stores them.
DELETION_LISTS = ("items", "collections", "searches", "tags")

# API names of the bibliographic fields present in every item table.
STANDARD_FIELDS = (
    "title",
    "abstractNote",
    "publicationTitle",
    "type",
    "publisher",
    "medium",
    "number",
    "volume",
    "issue",
    "pages",
    "date",
    "place",
    "archiveLocation",
    "language",
    "DOI",
    "ISBN",
    "url",
    "accessDate",
    "libraryCatalog",
    "extra",
)


def column_name(field: str) -> str:
    """Convert a field name to snake_case: ``abstractNote`` to ``abstract_note``, ``DOI`` to ``doi``."""
    return re.sub(r"(?<=[a-z])(?=[A-Z])", "_", field).lower()


FIELD_COLUMNS = tuple(column_name(field) for field in STANDARD_FIELDS)

# Structural columns of the item table, which precede the field columns.
ITEM_STRUCTURE = {
    "item_key": "string",
    "parent_item": "string",
    LIBRARY: "string",
    "deleted": "boolean",
    "item_type": "string",
    "creators": "array<string>",
    "collections": "array<string>",
    "tags": "array<string>",
    "automatic_tags": "array<string>",
}

_LOGIN_SCHEMA = "account_id bigint, fetched_at timestamp_ntz, payload string"
_ENVELOPE_SCHEMA = (
    f"record_id bigint, pull_id bigint, {LIBRARY} string, "
    "last_modified_version string, fetched_at timestamp_ntz"
)
_ITEM = {**ITEM_STRUCTURE, **dict.fromkeys(FIELD_COLUMNS, "string")}
_DELETED_STRUCT_FIELDS = ", ".join(f"{name}: array<string>" for name in DELETION_LISTS)

RECORD_SCHEMAS = {
    "api_listings": f"{_ENVELOPE_SCHEMA}, listing_kind string, payload string",
    "api_items": f"{_ENVELOPE_SCHEMA}, item_key string, item_version int, payload string",
    "api_collections": (
        f"{_ENVELOPE_SCHEMA}, collection_key string, collection_version int, payload string"
    ),
}

LANDED_SCHEMAS = {
    "api_fields": "field_name string, list_order int, base_field string, alias_rank int",
    "api_accounts": _LOGIN_SCHEMA,
    "api_groups": _LOGIN_SCHEMA,
    "api_pulls": (
        f"pull_id bigint, {LIBRARY} string, since_version int, head_version string, "
        "started_at timestamp_ntz"
    ),
    **RECORD_SCHEMAS,
}

STATE_SCHEMAS = {
    "stored_libraries": f"{LIBRARY} string, library_name string, cursor_version int",
    "stored_items": ", ".join(
        f"{name} {data_type}" for name, data_type in _ITEM.items()
    ),
    "stored_collections": (
        f"collection_key string, {LIBRARY} string, parent_collection string, collection_name string"
    ),
    "stored_history": (
        f"{LIBRARY} string, synced timestamp_ntz, version_from int, version_to int, "
        f"modified array<string>, deleted struct<{_DELETED_STRUCT_FIELDS}>"
    ),
}

SCHEMAS = {**LANDED_SCHEMAS, **STATE_SCHEMAS}

# Works entered manually from reference lists. They have no library and are unaffected by syncs.
IMPORTED_WORKS_SCHEMA = (
    "entry_id bigint, creators array<string>, title string, date string, "
    "publication_title string, doi string, extra string"
)
