"""Write hand-built test rows to a data directory as Parquet tables."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from biblake.schemas import LIBRARY, SCHEMAS


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


class Tables(dict):
    """Test rows keyed by table name. Unspecified columns default to null."""

    def add(self, table: str, library: str | None = None, **columns) -> None:
        """Append one row to ``table``."""
        self.setdefault(table, []).append({LIBRARY: library, **columns})

    def write(self, data_dir: Path) -> str:
        """Append one file to each table, seeding a new ``api_fields`` table from the sample data."""
        for name in (*SCHEMAS, "imported_works"):
            sample = pq.read_table(Path(sample_dir("sf0.001"), f"{name}.parquet"))
            table_dir = data_dir / f"{name}.parquet"
            rows = pa.Table.from_pylist(self.get(name, []), sample.schema)
            if name == "api_fields" and not table_dir.exists():
                rows = pa.concat_tables([sample, rows])
            table_dir.mkdir(parents=True, exist_ok=True)
            # Write, then rename, so a running stream never reads a partial file.
            pq.write_table(rows, table_dir / "_pending")
            (table_dir / "_pending").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
        return str(data_dir)
