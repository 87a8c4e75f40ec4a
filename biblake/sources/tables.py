"""Read landed responses and synced state with their declared schemas."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from biblake.schemas import (
    FIELD_COLUMNS,
    IMPORTED_WORKS_SCHEMA,
    ITEM_STRUCTURE,
    LIBRARY,
    SCHEMAS,
    STATE_SCHEMAS,
)
from biblake.sources.files import Location
from biblake.sources.store import Draft, Snapshot, Store, Table, schema_of


class _TableGroup:
    """A point-in-time view of a snapshot or draft. Tables are opened, and files listed, lazily."""

    def __init__(self, snapshot: Snapshot):
        self.snapshot = replace(snapshot, tables=dict(snapshot.tables))


def _table_property(name: str) -> cached_property[DataFrame]:
    return cached_property(lambda group: group.snapshot.read(name))


class LandedTables(_TableGroup):
    """Landed API responses that have yet to be applied."""

    fields = _table_property("api_fields")
    accounts = _table_property("api_accounts")
    groups = _table_property("api_groups")
    pulls = _table_property("api_pulls")
    listings = _table_property("api_listings")
    items = _table_property("api_items")
    collections = _table_property("api_collections")

    @property
    def records(self) -> tuple[DataFrame, ...]:
        """The tables whose rows belong to a pull and include its version header."""
        return self.listings, self.items, self.collections

    def where(self, condition: Column) -> LandedTables:
        """Return a copy with the ``records`` tables filtered by ``condition``."""
        result = LandedTables(self.snapshot)
        filtered_dfs = (df.where(condition) for df in self.records)
        result.listings, result.items, result.collections = filtered_dfs
        return result


class State(_TableGroup):
    """The four state tables maintained by syncs."""

    libraries = _table_property("stored_libraries")
    items = _table_property("stored_items")
    collections = _table_property("stored_collections")
    history = _table_property("stored_history")

    def by_name(self) -> dict[str, DataFrame]:
        """Return the state tables keyed by their names in the store."""
        return {name: self.snapshot.read(name) for name in STATE_SCHEMAS}


def open_tables(spark: SparkSession, data_dir: str) -> Snapshot:
    """Open the tables in ``data_dir``, which is a store or has one ``<name>.parquet`` per table."""
    snapshot = Store(spark, data_dir).snapshot()
    if snapshot.number == 0:
        root = snapshot.store.root
        for name, schema in SCHEMAS.items():
            snapshot.tables[name] = Table(schema, (f"{root}/{name}.parquet",))
    return snapshot


def read_landed(spark: SparkSession, data_dir: str) -> LandedTables:
    """Read the landed API responses in ``data_dir``."""
    return LandedTables(open_tables(spark, data_dir))


def read_state(spark: SparkSession, data_dir: str, all_fields: bool = False) -> State:
    """Read the synced state in ``data_dir``; ``all_fields`` discovers undeclared item columns."""
    snapshot = open_tables(spark, data_dir)
    if all_fields and "stored_items" in snapshot:
        snapshot.tables["stored_items"] = _with_discovered_columns(
            spark, snapshot.tables["stored_items"]
        )
    return State(snapshot)


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the item table in ``data_dir``."""
    return read_state(spark, data_dir).items


def read_imported_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the imported entries in ``data_dir`` as works with a null library, keyed by entry ID."""
    entries = spark.read.schema(IMPORTED_WORKS_SCHEMA).parquet(
        f"{data_dir}/imported_works.parquet"
    )
    return entries.selectExpr(
        "string(entry_id) AS item_key",
        f"string(NULL) AS {LIBRARY}",
        "false AS deleted",
        "'document' AS item_type",
        "string(NULL) AS pages",
        "* EXCEPT (entry_id)",
    )


def register_external_tables(draft: Draft, data_dir: str, *names: str) -> None:
    """Register the named tables of ``data_dir`` in the draft without copying their data."""
    source = open_tables(draft.spark, data_dir)
    draft.tables.update({name: source.tables[name] for name in names})


def open_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> Snapshot:
    """Return the latest snapshot of the store at ``output``, with the four state tables.

    A store that lacks them is bootstrapped from the state in ``data_dir``. If there is none, the
    tables are empty and nothing is committed, so a run on a mistyped path has no side effects.
    """
    snapshot = Store(spark, output).snapshot()
    if all(name in snapshot for name in STATE_SCHEMAS):
        return snapshot
    source_tables = open_tables(spark, data_dir).tables
    state_tables = {
        name: source_tables[name] for name in STATE_SCHEMAS if name in source_tables
    }
    existing_names = [
        name for name, table in state_tables.items() if _has_files(spark, table)
    ]
    if not existing_names:
        snapshot.tables.update(
            {name: Table(schema) for name, schema in STATE_SCHEMAS.items()}
        )
        return snapshot
    if "stored_items" in existing_names:
        state_tables["stored_items"] = _with_discovered_columns(
            spark, state_tables["stored_items"]
        )
    draft = snapshot.next_draft()
    draft.tables.update(state_tables)
    return draft.commit()


def clear_state(draft: Draft) -> None:
    """Drop every table from the draft and declare empty state tables."""
    draft.tables.clear()
    for name, schema in STATE_SCHEMAS.items():
        draft.declare(name, schema)


def _has_files(spark: SparkSession, table: Table) -> bool:
    return any(Location(spark, folder).exists() for folder in table.folders)


def _with_discovered_columns(spark: SparkSession, table: Table) -> Table:
    """Extend an item table's schema with undeclared field columns found in its files."""
    if (
        table.schema != STATE_SCHEMAS["stored_items"]
        or table.patches
        or not table.folders
    ):
        return table
    stored_df = spark.read.parquet(*table.folders)
    metadata_cols = (column for column in stored_df.columns if column.startswith("_"))
    extra_fields_df = stored_df.drop(*ITEM_STRUCTURE, *FIELD_COLUMNS, *metadata_cols)
    return replace(
        table,
        schema=", ".join(filter(None, [table.schema, schema_of(extra_fields_df)])),
    )
