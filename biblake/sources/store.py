"""Parquet table store with atomic multi-table commits.

Plain Parquet has no transactions, so data is always written to new directories, and a numbered
JSON manifest in ``commits/`` lists the directories that make up each table. Readers use the latest
manifest. Output from an interrupted run is not in any manifest, so it is never visible. Files are
never overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from biblake import __version__
from biblake.operators.changes import union_all
from biblake.operators.sieves import filter_with_bitmap
from biblake.sources.files import Location
from biblake.sources.scratch import ZSTD_OPTIONS, resolve_output_folder

# A table, or one of its buckets, is compacted once it has more than this many patches.
MAX_PATCHES = 30

# Number of hash buckets, one directory each, that a bucketed table splits each write into.
BUCKETS = 32

# The first release whose patches include the position column.
_MIN_READABLE_VERSION = (1, 1)

# Change marker in a patch: null for an insert, false for an upsert, true for a tombstone.
_REMOVED_COLUMN = "_removed"
# Sequence number of a patch: the number of directories written to the table before it.
_POSITION_COLUMN = "_position"


class StoreError(RuntimeError):
    """The store cannot perform the requested operation."""


class MissingTableError(StoreError):
    """The requested table does not exist in the store."""


class NewerStoreError(StoreError):
    """The store was last written by a newer version of biblake."""


@dataclass(frozen=True)
class Table:
    """Table metadata: base ``folders``, plus ``patches`` that may replace or delete rows by key.

    ``options`` are passed to the Parquet writer. With ``bucket_by``, each directory holds one hash
    bucket of that column, so that lookups of a few values can prune the other buckets.
    ``merged`` counts the directories replaced by compaction, so that positions keep increasing.
    """

    schema: str
    folders: Sequence[str] = ()
    patches: Sequence[str] = ()
    patch_key: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    bucket_by: str | None = None
    merged: int = 0

    def part(self, predicate: Callable[[str], bool]) -> Table:
        """Return a copy with only the folders and patches whose bucket satisfies ``predicate``."""
        folders, patches = (
            [folder for folder in paths if predicate(_parse_bucket(folder))]
            for paths in (self.folders, self.patches)
        )
        return replace(self, folders=folders, patches=patches)


@dataclass
class Snapshot:
    """The tables of a store as of one commit; commit 0 is the empty store.

    ``version`` is the biblake version that made the commit, and ``notes`` is the commit metadata.
    """

    store: Store
    number: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    version: str = __version__
    notes: Mapping[str, str] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    @property
    def spark(self) -> SparkSession:
        """The SparkSession used to read and write the store."""
        return self.store.spark

    def read(self, name: str, sifted: bool = False) -> DataFrame:
        """Read a table. Columns added after a directory was written are null in its rows.

        Use ``sifted`` for full scans of a table with many rows per patch key: a few small jobs
        first build a bitmap filter on the keys, so that very few rows are shuffled.
        """
        if name not in self:
            raise MissingTableError(f"{self.store.root} has no table {name}")
        return self._rows(self.tables[name], sifted)

    def read_near(self, name: str, keys: DataFrame) -> DataFrame:
        """Read only the buckets that ``keys`` hash to, or the whole table if it is not bucketed."""
        table = self.tables[name]
        if not table.bucket_by or self.is_unwritten(name):
            return self._rows(table)
        buckets = {
            str(bucket)
            for (bucket,) in keys.select(_bucket_expr(table)).distinct().collect()
        }
        return self._rows(table.part(lambda bucket: bucket in buckets))

    def is_unwritten(self, name: str) -> bool:
        """Return whether a table has been declared but never written to."""
        return not (self.tables[name].folders or self.tables[name].merged)

    def next_draft(self) -> Draft:
        """Start the next commit. Raises ``NewerStoreError`` if a newer biblake made this one."""
        if _parse_version(self.version) > _parse_version(__version__):
            raise NewerStoreError(
                f"{self.store.root} was written by version {self.version}; this is {__version__}"
            )
        return Draft(self.store, self.number + 1, dict(self.tables))

    def _rows(self, table: Table, sifted: bool = False) -> DataFrame:
        """Read a table, merging its patches on read.

        Unless ``sifted``, this takes at most two scans and one join, regardless of the patch count.
        """
        folders = [*table.folders, *table.patches]
        if not folders:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins with it.
            return self.spark.createDataFrame([], table.schema).limit(0)
        if not (table.patches and table.patch_key):
            return self.spark.read.schema(table.schema).parquet(*folders)
        reader = self.spark.read.schema(
            f"{table.schema}, {_REMOVED_COLUMN} boolean, {_POSITION_COLUMN} int"
        )
        rows = reader.parquet(*folders).where(f"{_REMOVED_COLUMN} IS NOT true")
        delete_keys = reader.parquet(*table.patches).where(
            f"{_REMOVED_COLUMN} IS NOT NULL"
        )
        latest_position = F.max(_POSITION_COLUMN).alias("last")
        delete_keys = (
            delete_keys.groupBy(*table.patch_key).agg(latest_position).alias("retired")
        )
        # As in ``skew_join``, the hash condition allows a skewed key to be split.
        condition_template = (
            "rows.{0} = retired.{0} AND hash(rows.{0}) = hash(retired.{0})"
        )
        key_conditions = map(condition_template.format, table.patch_key)
        is_superseded = " AND ".join(
            [*key_conditions, f"zeroifnull({_POSITION_COLUMN}) < retired.last"]
        )

        def drop_superseded(df: DataFrame) -> DataFrame:
            return df.alias("rows").join(delete_keys, expr(is_superseded), "left_anti")

        key = [*table.patch_key, _POSITION_COLUMN]
        current_df = (
            filter_with_bitmap(rows, key, drop_superseded)
            if sifted
            else drop_superseded(rows)
        )
        return current_df.drop(_REMOVED_COLUMN, _POSITION_COLUMN)


class Draft(Snapshot):
    """An uncommitted snapshot. Its writes become visible to other readers only after ``commit``.

    ``append``, ``upsert`` and ``patch`` write only the changes, regardless of the table size.
    """

    def declare(self, name: str, schema: str, bucket_by: str | None = None) -> None:
        """Create an empty table if it does not exist. Its patch key must include ``bucket_by``."""
        self.tables.setdefault(name, Table(schema, bucket_by=bucket_by))

    def overwrite(self, name: str, df: DataFrame, **options: str) -> DataFrame:
        """Overwrite a table and return it. ``options`` apply to all of its Parquet writes."""
        return self._add(name, Table(schema_of(df), options=options), df)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return the written rows."""
        return self._add(name, self.tables[name], df)

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``df`` into a table by ``key`` and return the written rows."""
        return self._change(
            name, schema_of(df), key, df.withColumn(_REMOVED_COLUMN, lit(False))
        )

    def patch(self, name: str, df: DataFrame, delete_keys: DataFrame) -> None:
        """Delete the rows that match ``delete_keys`` on all of its columns, then insert ``df``."""
        changes = df
        if not self.is_unwritten(name):
            changes = union_all(
                [df, delete_keys.withColumn(_REMOVED_COLUMN, lit(True))]
            )
        self._change(name, schema_of(df), delete_keys.columns, changes)

    def commit(self, **notes: str) -> Snapshot:
        """Commit all writes. Raises ``FileExistsError`` if another run committed first."""
        tables = {name: asdict(table) for name, table in sorted(self.tables.items())}
        manifest = {"version": self.version, "notes": notes, "tables": tables}
        self.store.manifest(self.number).create_text(json.dumps(manifest, indent=2))
        return Snapshot(self.store, self.number, dict(self.tables), self.version, notes)

    def _change(
        self, name: str, schema: str, key: Sequence[str], changes: DataFrame
    ) -> DataFrame:
        """Add a patch and evolve the table to its schema, which may have additional columns."""
        table = self.tables[name]
        if table.patch_key and list(table.patch_key) != list(key):
            raise ValueError(f"{name} is patched by {table.patch_key}, not by {key}")
        return self._add(name, replace(table, schema=schema, patch_key=key), changes)

    def _add(self, name: str, table: Table, changes: DataFrame) -> DataFrame:
        position = table.merged + len(table.folders) + len(table.patches)
        if position:
            new_paths = self._write(
                name, table, changes.withColumn(_POSITION_COLUMN, lit(position))
            )
            table = replace(table, patches=[*table.patches, *new_paths])
        else:
            new_paths = self._write(name, table, changes)
            table = replace(table, folders=new_paths)
        self.tables[name] = self._compacted(name, table)
        return self._rows(Table(table.schema, new_paths))

    def _compacted(self, name: str, table: Table) -> Table:
        """Compact the buckets that exceed ``MAX_PATCHES``, leaving the others unchanged."""
        patch_counts = Counter(map(_parse_bucket, table.patches))
        to_compact = table.part(lambda bucket: patch_counts[bucket] > MAX_PATCHES)
        if not to_compact.patches:
            return table
        unchanged = table.part(lambda bucket: patch_counts[bucket] <= MAX_PATCHES)
        folders = [
            *unchanged.folders,
            *self._write(name, table, self._rows(to_compact)),
        ]
        merged_count = table.merged + len(to_compact.folders) + len(to_compact.patches)
        return replace(unchanged, folders=folders, merged=merged_count)

    def _write(self, name: str, table: Table, df: DataFrame) -> list[str]:
        folder = f"{self.store.root}/tables/{name}-{self.number}-{uuid.uuid4().hex}"
        options = {**ZSTD_OPTIONS, **table.options}
        if not table.bucket_by:
            df.write.options(**options).parquet(folder)
            return [folder]
        bucketed_df = df.withColumn("bucket", _bucket_expr(table)).hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.options(**options).partitionBy("bucket").parquet(folder)
        children = Location(self.spark, folder).children()
        return [
            f"{folder}/{child}" for child in children if child.startswith("bucket=")
        ]


class Store:
    """A directory of tables. ``root`` defaults to a new path in the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, resolve_output_folder(spark, root)).absolute()

    def manifest(self, commit_number: int) -> Location:
        """Return the location of a commit's manifest file."""
        return Location(self.spark, f"{self.root}/commits/{commit_number:010d}.json")

    def snapshot(self, commit_number: int | None = None) -> Snapshot:
        """Return the snapshot as of the given commit, defaulting to the latest."""
        commit_number = (
            self._newest_commit() if commit_number is None else commit_number
        )
        if commit_number == 0:
            return Snapshot(self)
        manifest = json.loads(self.manifest(commit_number).read_text())
        if _parse_version(manifest["version"]) < _MIN_READABLE_VERSION:
            raise StoreError(
                f"{self.root} has an outdated layout; sync into a new store"
            )
        tables = {name: Table(**table) for name, table in manifest["tables"].items()}
        return Snapshot(
            self, commit_number, tables, manifest["version"], manifest["notes"]
        )

    def begin(self) -> Draft:
        """Begin a transaction on top of the latest commit."""
        return self.snapshot().next_draft()

    def publish(self, name: str, df: DataFrame, **options: str) -> DataFrame:
        """Overwrite one table in its own commit and return the committed table."""
        draft = self.begin()
        draft.overwrite(name, df, **options)
        return draft.commit().read(name)

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the latest commit, for use by a retention policy."""
        referenced_paths = {
            folder.partition("/bucket=")[0]
            for table in self.snapshot().tables.values()
            for folder in (*table.folders, *table.patches)
        }
        tables_dir = Location(self.spark, f"{self.root}/tables")
        return sorted(
            {f"{tables_dir.path}/{name}" for name in tables_dir.children()}
            - referenced_paths
        )

    def _newest_commit(self) -> int:
        """Binary search for the latest commit. Numbers have no gaps, so no listing is needed."""
        low, high = 0, 1
        while self.manifest(high).exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self.manifest(mid).exists():
                low = mid
            else:
                high = mid
        return low


def schema_of(df: DataFrame) -> str:
    """Return a DataFrame's schema as a DDL string, the format used in table metadata."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def _bucket_expr(table: Table) -> Column:
    return pmod(xxhash64(table.bucket_by), lit(BUCKETS))


def _parse_bucket(folder: str) -> str:
    """Return the bucket ID from a directory path, or an empty string for an unbucketed table."""
    name = folder.rpartition("/")[2]
    return name.removeprefix("bucket=") if name.startswith("bucket=") else ""


def _parse_version(version: str) -> tuple[int, ...]:
    return tuple(int(part) for part in version.split("."))
