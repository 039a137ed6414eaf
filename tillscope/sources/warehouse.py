"""A Parquet warehouse with atomic multi-table transactions.

Each write goes to a new directory. A transaction commits by publishing a small manifest that lists
each table's directories, so an interrupted job has no visible effect and readers always see a
consistent snapshot. The manifest also stores progress markers, such as the last applied
micro-batch, that let reruns skip completed work. Assumes a single writer at a time.
"""

import copy
import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillscope.sources.files import Location, ManagedFolder
from tillscope.sources.schemas import SchemaMismatch
from tillscope.sources.scratch import scratch_path


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer can identify as an empty relation."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


class Snapshot:
    """The tables and progress markers of a warehouse at a specific version."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.root = root
        self._manifest = manifest

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    @property
    def version(self) -> int:
        return self._manifest["version"]

    def names(self) -> list[str]:
        return sorted(self._manifest["tables"])

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._manifest["tables"][name]["schema"])

    def folders(self, name: str) -> list[str]:
        """Return the data directories of a table or model, oldest first."""
        entry = self._manifest["tables"][name]
        return [
            *entry["borrowed"],
            *(f"{self.root}/{name}/{folder}" for folder in entry["folders"]),
        ]

    def read(self, name: str, newest: int | None = None) -> DataFrame:
        """Read a table. If `newest` is set, read only that many of its latest data directories."""
        folders = self.folders(name)[-newest:] if newest else self.folders(name)
        if not folders:
            return empty_dataframe(self.spark, self.schema(name))
        return self.spark.read.schema(self.schema(name)).parquet(*folders)

    def mark(self, key: str) -> str | int | None:
        return self._manifest["marks"].get(key)


class Transaction(Snapshot):
    """An uncommitted warehouse version. Its writes are visible only to itself until commit."""

    def __init__(self, base: Snapshot):
        manifest = copy.deepcopy(base._manifest) | {"version": base.version + 1}
        super().__init__(base.spark, base.root, manifest)
        self._staged: list[ManagedFolder] = []

    def create(self, name: str, schema: StructType, borrow: str | None = None) -> None:
        """Create an empty table, or a shallow clone of the Parquet files at `borrow`.

        External files are never copied or modified, and must remain at their original path.
        """
        external_paths = [str(Location(self.spark, borrow))] if borrow else []
        entry = {
            "schema": schema.jsonValue(),
            "borrowed": external_paths,
            "folders": [],
        }
        self._manifest["tables"][name] = entry

    def append(self, name: str, df: DataFrame, **options: int | str) -> DataFrame:
        """Append to a table, creating it if needed, and read back the appended rows."""
        if name not in self:
            self.create(name, df.schema)
        expected = self.schema(name).simpleString()
        actual = df.schema.simpleString()
        if actual != expected:
            raise SchemaMismatch(f"{name} holds {expected}, not {actual}")
        df.write.options(**options).parquet(self._add_folder(name))
        return self.read(name, newest=1)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back. `df` may be derived from the same table."""
        self.create(name, df.schema)
        return self.append(name, df)

    def replace_once(self, name: str, df: DataFrame, idempotency_key: str) -> None:
        """Overwrite a table idempotently. Completed output with the same `idempotency_key`, from
        either the current version or an interrupted run, is reused instead of rewritten.
        """
        current_paths = self.folders(name) if name in self else []
        self.create(name, df.schema)
        for marker in Location(
            self.spark, f"{self.root}/{name}/*-{idempotency_key}-*/_SUCCESS"
        ).matches():
            path = marker.rpartition("/")[0]
            folder = path.rpartition("/")[2]
            if path in current_paths or folder.startswith(f"v{self.version:08d}"):
                self._manifest["tables"][name]["folders"].append(folder)
                return
        df.write.parquet(self._add_folder(name, f"-{idempotency_key}"))

    def retire_newest(self, name: str, folder_count: int) -> None:
        """Remove the table's last `folder_count` appends from the manifest, keeping their files."""
        del self._manifest["tables"][name]["folders"][-folder_count:]

    def save_model(self, name: str, model: MLWritable) -> None:
        """Save a fitted Spark ML model, which can be loaded from `folders(name)[0]`."""
        self.create(name, StructType())
        model.save(self._add_folder(name))

    def set_mark(self, key: str, value: str | int | None) -> None:
        self._manifest["marks"][key] = value

    def _add_folder(self, name: str, suffix: str = "") -> str:
        folder = ManagedFolder(
            self.spark, f"{self.root}/{name}", f"v{self.version:08d}{suffix}"
        )
        self._staged.append(folder)
        self._manifest["tables"][name]["folders"].append(folder.name)
        return str(folder)


class Warehouse(Snapshot):
    """A warehouse opened at its latest snapshot, with support for committing new versions.

    Without a `root`, the warehouse is stored in scratch space for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        root = str(Location(spark, root or scratch_path(spark, "warehouse")))
        latest_manifest = Location(spark, f"{root}/_manifests/*.json").last_match()
        empty_manifest = {"version": 0, "tables": {}, "marks": {}}
        super().__init__(
            spark,
            root,
            (
                json.loads(latest_manifest.read_text())
                if latest_manifest
                else empty_manifest
            ),
        )
        self._last_used: dict[ManagedFolder, int] = {}

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically, or roll them back if it raises."""
        transaction = Transaction(self)
        try:
            yield transaction
        except BaseException:
            for folder in transaction._staged:
                folder.remove()
            raise
        manifest = Location(
            self.spark, f"{self.root}/_manifests/{transaction.version:012d}.json"
        )
        manifest.publish_text(json.dumps(transaction._manifest))
        self._manifest = transaction._manifest
        referenced = {
            name
            for table in self._manifest["tables"].values()
            for name in table["folders"]
        }
        active_folders = [
            folder for folder in self._last_used if folder.name in referenced
        ]
        self._last_used |= dict.fromkeys(
            [*active_folders, *transaction._staged], self.version
        )

    def remove_own_leftovers(self, retained_versions: int) -> None:
        """Delete directories written by this instance that are not referenced by the current
        version or the previous `retained_versions` versions."""
        for folder, version in list(self._last_used.items()):
            if version < self.version - retained_versions:
                folder.remove()
                del self._last_used[folder]

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically overwrite a single table and read it back."""
        with self.transaction() as transaction:
            return transaction.replace(name, df)

    def export(self, name: str, df: DataFrame, partition_by: str) -> DataFrame:
        """Overwrite directory `name` with partitioned Parquet for tools without manifest support.

        Data is written to a staging directory, then renamed into place. Any previous export is
        archived under `_earlier_exports`. If the target exists but is not an export, it is left
        untouched and `FileExistsError` is raised.
        """
        target = Location(self.spark, f"{self.root}/{name}")
        if target.exists() and not Location(self.spark, f"{target}/_EXPORT").exists():
            raise FileExistsError(f"{target} holds something other than an export")
        staging_dir = ManagedFolder(self.spark, f"{self.root}/_drafts", name)
        df.write.parquet(str(staging_dir), partitionBy=partition_by)
        Location(self.spark, f"{staging_dir}/_EXPORT").publish_text(staging_dir.name)
        if target.exists():
            target.move_to(
                Location(self.spark, f"{self.root}/_earlier_exports/{staging_dir.name}")
            )
        staging_dir.move_to(target)
        return self.spark.read.schema(df.schema).parquet(str(target))

    def unused_folders(self) -> list[str]:
        """List directories orphaned by overwrites or killed runs, excluding possible active writes.

        Nothing is deleted, because only the warehouse owner knows whether readers still need them.
        """
        referenced = {folder for name in self.names() for folder in self.folders(name)}
        all_folders = Location(self.spark, f"{self.root}/[^_]*/v[0-9]*-*").matches()
        next_version_prefix = f"v{self.version + 1:08d}"
        return [
            folder
            for folder in all_folders
            if folder not in referenced
            and folder.rpartition("/")[2] < next_version_prefix
        ]
