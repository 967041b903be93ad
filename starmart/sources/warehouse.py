"""A set of Parquet tables that are published together atomically.

Jobs only write to new folders. A small JSON manifest, ``releases/<number>.json``, lists the
folders of every table and is written last; readers use the latest manifest. A failed job
therefore has no visible effect, and no job overwrites files that a query is still reading.
A table is just the Parquet files in its folders. Only one writer is supported at a time; a
concurrent writer fails when it publishes.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.schema import SCHEMAS, STAR_TABLES
from starmart.sources.files import Folder
from starmart.sources.tables import ParquetFolder, empty_table

# A data folder name consists of the target release number and a unique suffix.
_WRITE_ID_PATTERN = re.compile(r"/write_id=r(\d+)-([0-9a-f]+)")


# Maps each partition column to the SQL expression that computes its integer value.
Layout = Mapping[str, str]

# Enough for a few gigabytes. Increase for larger tables so that each bucket is quick to rewrite.
DEFAULT_BUCKETS = 16


def hash_buckets(key: Sequence[str], num_buckets: int) -> Layout:
    """Return a layout that hash-partitions a table by ``key`` into ``num_buckets`` buckets."""
    return {"bucket": f"pmod(xxhash64({', '.join(key)}), {num_buckets:d})"}


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry. ``greatest_id`` is set only if the last writer recorded it."""

    schema: dict
    folders: Sequence[str] = ()
    layout: Layout = field(default_factory=dict)
    derived_from: Sequence[str] = ()
    greatest_id: int | None = None


class Release:
    """A published snapshot of the warehouse. ``release[name]`` reads a table."""

    def __init__(self, warehouse: Warehouse, number: int, manifest: dict):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.number = number
        self.notes: dict = manifest.get("notes", {})
        self.tables = {
            name: StoredTable(**t) for name, t in manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise KeyError(
                f"no table {name!r} in the warehouse at {self.warehouse.root.location}"
            )
        return self._scan(name, self.tables[name].folders)

    def register_views(self, names: Iterable[str] | None = None) -> None:
        """Register the named tables (all by default) as temporary views for ``spark.sql``."""
        for name in names or self.tables:
            self[name].createOrReplaceTempView(name)

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        table = self.tables[name]
        root = self.warehouse.root
        schema = StructType.fromJson(table.schema)
        if not folders:
            return empty_table(self.spark, schema)
        # External files are listed by URI; managed files are relative to the warehouse root.
        paths = [folder if ":/" in folder else root / folder for folder in folders]
        reader = self.spark.read.schema(schema)
        if table.layout:
            return reader.option("basePath", root / name).parquet(*paths).to(schema)
        return reader.parquet(*paths)


class Draft(Release):
    """An unpublished release. It reads its own writes, which other readers cannot see yet.

    When used as a context manager, it publishes if the block exits without an error.
    """

    def __init__(self, base: Release, manifest: dict):
        super().__init__(base.warehouse, base.number + 1, manifest)
        self.base = base
        self._lock = Lock()

    def __enter__(self) -> Draft:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.publish()

    @property
    def changed(self) -> bool:
        """Whether the draft differs from its base release."""
        return (self.tables, self.notes) != (self.base.tables, self.base.notes)

    def create(self, name: str, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if name not in self:
            parsed = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            with self._lock:
                self.tables[name] = StoredTable(parsed.toNullable().jsonValue())

    def create_star_schema(self) -> None:
        """Create the four dimension tables and the fact table if they do not exist."""
        for name in STAR_TABLES:
            self.create(name, SCHEMAS[name])

    def add_columns(self, name: str, ddl: str) -> None:
        """Add any missing columns from ``ddl`` to a table. They are null in existing rows."""
        schema = StructType.fromJson(self.tables[name].schema)
        if new_fields := [
            col for col in StructType.fromDDL(ddl) if col.name not in schema.names
        ]:
            merged_schema = StructType([*schema, *new_fields]).jsonValue()
            with self._lock:
                self.tables[name] = replace(self.tables[name], schema=merged_schema)

    def adopt(self, source: ParquetFolder, names: Iterable[str]) -> None:
        """Register external Parquet tables without copying or modifying their files."""
        for name in names:
            self.create(name, SCHEMAS.get(name) or source[name].schema)
            self._change(
                name,
                folders=[Folder(self.spark, source.path(name)).location],
                layout={},
            )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return it, read back from storage."""
        self._change(name, folders=self._write(name, df), layout={})
        return self[name]

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df``, matching columns by name, and return the new rows read from storage."""
        new_folders = self._write(
            name, df, self.tables[name].layout if name in self else {}
        )
        self._change(name, folders=[*self.tables[name].folders, *new_folders])
        return self._scan(name, new_folders)

    def append_unlisted(self, name: str, df: DataFrame) -> None:
        """Append rows not yet stored (``EXCEPT ALL`` semantics), e.g. to a quarantine table."""
        new_df = df.exceptAll(self[name].select(*df.columns)) if name in self else df
        self.append(name, new_df)

    def rewrite_partitions(
        self,
        name: str,
        layout: Layout,
        changes_df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        rebalance: bool = True,
    ) -> None:
        """Rewrite the partitions affected by ``changes_df`` by applying ``merge`` to their rows.

        No other partition is read or written, unless the table must be repartitioned to ``layout``.
        There is no need to ``rebalance`` if ``merge`` leaves each task with only a few partitions.
        """
        affected = tuple(
            "".join(
                f"/{column}={value}"
                for column, value in zip(layout, values, strict=True)
            )
            for values in changes_df.selectExpr(*layout.values()).distinct().collect()
        )
        if not affected:
            return
        table = self.tables[name]
        retained = {
            f
            for f in table.folders
            if table.layout == layout and not f.endswith(affected)
        }
        merged_df = merge(self._scan(name, sorted(set(table.folders) - retained)))
        new_folders = self._write(name, merged_df, layout, rebalance)
        self._change(name, folders=[*sorted(retained), *new_folders], layout=layout)

    def note_greatest_id(self, name: str, max_id: int) -> None:
        """Record the maximum ID to save the next writer a scan. Later table writes clear it."""
        with self._lock:
            self.tables[name] = replace(self.tables[name], greatest_id=max_id)

    def materialize_view(
        self, name: str, df: DataFrame, sources: Sequence[str]
    ) -> DataFrame:
        """Store ``df`` as a materialized view that is dropped when any of ``sources`` changes."""
        self._change(name, folders=self._write(name, df), derived_from=list(sources))
        return self[name]

    def added(self, name: str) -> DataFrame:
        """Return the rows that this draft has appended to a table."""
        base_folders = self.base.tables[name].folders if name in self.base else ()
        return self._scan(
            name, [f for f in self.tables[name].folders if f not in base_folders]
        )

    def new_folder(self, name: str) -> str:
        """Return a unique path for the next write to ``name``, relative to the warehouse root."""
        return f"{name}/write_id=r{self.number}-{uuid4().hex}"

    def save(self, label: str) -> None:
        """Save the draft without publishing it, so ``Warehouse.saved_draft`` can resume it."""
        self.warehouse.root.write_new_text(
            _draft_file(label, self.number), self._listing()
        )

    def publish(self) -> Release:
        """Publish all changes atomically. A draft without changes publishes nothing."""
        if self.changed:
            self.warehouse.root.write_new_text(
                _release_file(self.number), self._listing()
            )
        return self.warehouse.current()

    def _listing(self) -> str:
        tables = {name: asdict(table) for name, table in self.tables.items()}
        return json.dumps({"notes": self.notes, "tables": tables})

    def _write(
        self,
        name: str,
        df: DataFrame,
        layout: Layout | None = None,
        rebalance: bool = True,
    ) -> list[str]:
        """Write ``df`` and return the new folders: one per partition, or one if unpartitioned."""
        self.create(name, df.schema)
        schema = StructType.fromJson(self.tables[name].schema)
        if unknown_columns := set(df.columns) - set(schema.names):
            raise ValueError(f"{name} has no columns {sorted(unknown_columns)}")
        folder = self.new_folder(name)
        root = self.warehouse.root
        if not layout:
            df.to(schema).write.parquet(root / folder)
            return [folder]
        output_df = df.to(schema).withColumns(
            {col: F.expr(sql) for col, sql in layout.items()}
        )
        if rebalance:
            output_df = output_df.hint("rebalance", *layout)
        output_df.write.partitionBy(*layout).parquet(root / folder)
        return root.glob("/".join([folder, *(f"{col}=*" for col in layout)]))

    def _change(self, name: str, **fields: Any) -> None:
        with self._lock:
            tables = {
                n: t for n, t in self.tables.items() if name not in t.derived_from
            }
            self.tables = tables | {
                name: replace(tables[name], greatest_id=None, **fields)
            }


class Warehouse:
    """A warehouse rooted at ``location``, which need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)
        manifests = self.root.glob("releases/*.json")
        self._newest = (
            int(manifests[-1][len("releases/") : -len(".json")]) if manifests else 0
        )

    def current(self) -> Release:
        """Return the latest release, which has no tables if nothing has been published."""
        while self.root.exists(_release_file(self._newest + 1)):
            self._newest += 1
        return self.release(self._newest)

    def release(self, number: int) -> Release:
        """Return a release by number. It stays readable as long as its folders are retained."""
        return Release(self, number, self._listing(number))

    def draft(self) -> Draft:
        """Start a draft of the next release."""
        base = self.current()
        return Draft(base, self._listing(base.number))

    def saved_draft(self, label: str) -> Draft | None:
        """Return the draft saved as ``label`` since the last release, or None."""
        base = self.current()
        draft_path = _draft_file(label, base.number + 1)
        if not self.root.exists(draft_path):
            return None
        return Draft(base, json.loads(self.root.read_text(draft_path)))

    def unused_folders(self, keep: int = 2) -> list[str]:
        """List data folders not referenced by the latest ``keep`` releases, for a retention job.

        The library itself never deletes from a warehouse. Folders of a draft that may still be
        published are excluded.
        """
        latest = self.current().number
        retained = range(max(latest - max(keep, 1), 0) + 1, latest + 1)
        referenced = set(
            _WRITE_ID_PATTERN.findall(
                "".join(self.root.read_text(_release_file(n)) for n in retained)
            )
        )
        matches = {
            folder: _WRITE_ID_PATTERN.search(folder)
            for folder in self.root.glob("*/write_id=r*")
        }
        return [
            self.root / folder
            for folder, match in matches.items()
            if match and int(match[1]) <= latest and match.groups() not in referenced
        ]

    def _listing(self, number: int) -> dict:
        return json.loads(self.root.read_text(_release_file(number))) if number else {}


def _release_file(number: int) -> str:
    return f"releases/{number:010d}.json"


def _draft_file(label: str, number: int) -> str:
    return f"drafts/{number:010d}-{label}.json"
