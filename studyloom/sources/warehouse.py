"""Atomic publishing of Parquet tables.

A job writes its tables to new directories, then commits a small manifest listing the directories
of each table. Readers start from the latest manifest, so they see all of a job's changes or none,
and a failed job leaves only unreferenced directories. Nothing is overwritten or deleted. A
warehouse supports one writer at a time and any number of concurrent readers.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studyloom.operators.keys import keep_latest_per_key
from studyloom.operators.projection import union_all
from studyloom.operators.skew import salted_lookup_join
from studyloom.session import get_compression_codec, configure_session
from studyloom.sources.files import Folder

# Each patch adds read overhead, so a table is compacted once it has this many.
MAX_PATCHES = 16
# Compaction threshold for appended parts, which add less read overhead than patches.
MAX_PARTS = 64

_log = logging.getLogger(__name__)


class MissingTableError(LookupError):
    """Raised when a requested table has not been delivered or published."""


@dataclass(frozen=True)
class StoredTable:
    """Metadata for a merge-on-read table: base ``parts`` and ``patches`` that upsert by ``key``."""

    schema: dict
    parts: Sequence[str] = ()
    key: Sequence[str] = ()
    patches: Sequence[str] = ()


@dataclass
class Version:
    """A consistent snapshot of all tables.

    ``loads`` holds the high-water mark of each named load, stream or sequence, so later runs can
    detect replays and resume.
    """

    spark: SparkSession
    location: str
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a table as of this version, isolated from later commits. Rows are unordered."""
        if name not in self:
            raise MissingTableError(f"there is no table {name} in {self.location}")
        table = self.tables[name]
        base_df = self._scan(table, table.parts)
        if not table.patches:
            return base_df
        patched_keys = self._scan(table, table.patches).select(*table.key)
        unchanged_df = salted_lookup_join(
            base_df, patched_keys, table.key, [], "left_anti", match_nulls=True
        )
        return unchanged_df.unionByName(self._newest_patch_rows(table))

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for use with ``spark.sql``."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def _newest_patch_rows(self, table: StoredTable) -> DataFrame:
        if len(table.patches) == 1:
            return self._scan(table, table.patches)
        patches_df = union_all(
            self._scan(table, [folder]).withColumn("_patch", F.lit(patch_index))
            for patch_index, folder in enumerate(table.patches)
        )
        return keep_latest_per_key(patches_df, table.key, ["_patch"]).drop("_patch")

    def _scan(self, table: StoredTable, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(table.schema))
        return reader.parquet(*(f"{self.location}/{folder}" for folder in folders))


class Draft(Version):
    """An uncommitted version whose changes are visible only to the job writing it.

    If a job has already written data under a ``new_folder`` path, it can pass that directory as
    ``written`` to register the data without rewriting it.
    """

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(name, StoredTable(schema.jsonValue()))

    def new_folder(self, name: str) -> str:
        """Return a unique data path for a table, relative to the warehouse root."""
        return f"{name}/{self.number:08d}-{uuid.uuid4().hex}"

    def replace(
        self, name: str, df: DataFrame, written: str | None = None
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        parts = [written or self._write(name, df)]
        self.tables[name] = StoredTable(df.schema.jsonValue(), parts)
        return self.read(name)

    def append(self, name: str, df: DataFrame, written: str | None = None) -> DataFrame:
        """Append ``df`` to the table, creating it if needed, and return the written rows."""
        if self._accepting(name, df).patches:
            # Compact first, or existing patches would mask appended rows with matching keys.
            self.compact(name)
        parts = [*self.tables[name].parts, written or self._write(name, df)]
        self.tables[name] = StoredTable(df.schema.jsonValue(), parts)
        if len(parts) >= MAX_PARTS:
            self.compact(name)
        return self._scan(self.tables[name], parts[-1:])

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``df`` (one row per key), replacing all stored rows with a null-safe key match.

        Only the rows of ``df`` are written and returned, so cost scales with the change size.
        """
        table = self._accepting(name, df)
        if not table.parts:
            return self.append(name, df)
        if table.patches and list(table.key) != list(key):
            raise ValueError(
                f"{name} is keyed by {list(table.key)}, not by {list(key)}"
            )
        patches = [*table.patches, self._write(name, df)]
        self.tables[name] = StoredTable(
            df.schema.jsonValue(), table.parts, list(key), patches
        )
        if len(patches) >= MAX_PATCHES:
            self.compact(name)
        return self._scan(self.tables[name], patches[-1:])

    def compact(self, name: str) -> None:
        """Rewrite a table fragmented by appends or upserts as a single part."""
        self.replace(name, self.read(name))

    def _accepting(self, name: str, df: DataFrame) -> StoredTable:
        """Get or create the table and validate ``df``'s schema; new columns are null in old rows."""
        self.create(name, df.schema)
        input_types = dict(df.dtypes)
        for column in StructType.fromJson(self.tables[name].schema):
            if input_types.get(column.name) != column.dataType.simpleString():
                raise ValueError(
                    f"rows for {name} lack the column {column.simpleString()}"
                )
        return self.tables[name]

    def _write(self, name: str, df: DataFrame) -> str:
        folder = self.new_folder(name)
        df.write.parquet(
            f"{self.location}/{folder}", compression=get_compression_codec(self.spark)
        )
        _log.info("wrote %s/%s", self.location, folder)
        return folder


class Warehouse:
    """A directory of published tables."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = configure_session(spark)
        self._location = location
        self._manifests = Folder(spark, f"{location}/_versions")

    def current(self) -> Version:
        """Return the latest published version, or an empty version 0 if there is none."""
        latest_manifest_name = self._manifests.last_name("*.json")
        if latest_manifest_name is None:
            return Version(self._spark, self._location)
        manifest = json.loads(self._manifests.read_text(latest_manifest_name))
        tables = {
            name: StoredTable(
                table["schema"], table["parts"], table["key"], table["patches"]
            )
            for name, table in manifest["tables"].items()
        }
        return Version(
            self._spark, self._location, manifest["number"], tables, manifest["loads"]
        )

    @contextmanager
    def publish(self) -> Iterator[Draft]:
        """Yield a draft of the next version and commit its changes unless the block raises.

        Raises ``FileExistsError`` if a concurrent writer has committed first.
        """
        base = self.current()
        draft = Draft(
            self._spark,
            self._location,
            base.number + 1,
            {**base.tables},
            {**base.loads},
        )
        yield draft
        if (draft.tables, draft.loads) == (base.tables, base.loads):
            draft.number = base.number
            return
        tables = {name: asdict(table) for name, table in draft.tables.items()}
        manifest = {"number": draft.number, "tables": tables, "loads": draft.loads}
        self._manifests.create_text(f"{draft.number:012d}.json", json.dumps(manifest))
        _log.info("published version %d of %s", draft.number, self._location)
