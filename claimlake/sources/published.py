"""Versioned Parquet tables with separate write and publish steps.

An in-place overwrite leaves a partially written table if the job fails, and cannot read the rows it is replacing.
Instead, Spark writes every change to a new folder, and a small version file, written last, maps each partition to
its folders::

    <table>/write=<id>/claim_month=2009-03-01/*.parquet
    <table>/_versions/0000000007.json

Nothing is ever deleted, so readers of older versions keep working. ``unreferenced`` lists folders eligible for cleanup.
Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from claimlake.sources.storage import Folder

VERSIONS_FOLDER = "_versions"
UNPARTITIONED_KEY = ""

# An append compacts any partition with more folders than this, which bounds the size of a version file.
MOST_FOLDERS = 16


@dataclass(frozen=True)
class Version:
    """A table snapshot: each partition's base and ``appended`` folders, and the last streaming batch ID, if any."""

    number: int
    schema_json: dict
    folders: dict[str, str]
    batch_id: int | None = None
    appended: dict[str, list[str]] = field(default_factory=dict)

    def stacks(self) -> dict[str, list[str]]:
        """Map each partition value to all of its folders, oldest first."""
        return {
            value: [folder, *self.appended.get(value, [])]
            for value, folder in self.folders.items()
        }

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.schema_json).toNullable()


class PublishedTable:
    """A versioned table, optionally partitioned by one non-null column of dates, integers or path-safe strings.

    Rows are shuffled by the partition column before writing. Pass ``rebalance=False`` to skip the shuffle when
    there are few enough partitions for every task to write a file to each.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self.spark = spark
        self.partition_by = partition_by
        self._sort_by = tuple(sort_by)
        self._rebalance = rebalance
        self._folder = Folder(spark, location)
        self.location = self._folder.uri

    def current(self) -> Version | None:
        """Return the latest published version, or ``None`` if there is none.

        Version numbers are consecutive, so an exponential search avoids listing the version files.
        """
        latest, step = 0, 1
        while step:
            exists = self._folder.has(_version_file_path(latest + step))
            latest, step = (latest + step, step * 2) if exists else (latest, step // 2)
        return (
            Version(**json.loads(self._folder.read_text(_version_file_path(latest))))
            if latest
            else None
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a streaming batch is already committed, as when it is replayed after a restart."""
        version = self.current()
        return (
            version is not None
            and version.batch_id is not None
            and version.batch_id >= batch_id
        )

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current version. If ``partitions`` is given, all others are pruned before file listing."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"No table has been published at {self.location}.")
        selected_partitions = (
            version.folders.keys()
            if partitions is None
            else {str(value) for value in partitions}
        )
        folder_groups = (
            folders
            for value, folders in version.stacks().items()
            if value in selected_partitions
        )
        return self._read_folders(version.schema, folder_groups)

    def write(
        self,
        df: DataFrame,
        partitions: Iterable[object] | None = None,
        batch_id: int | None = None,
        keeping: DataFrame | None = None,
    ) -> Version:
        """Write the data files for the next version, which is not visible to readers until passed to ``publish``.

        ``df`` overwrites the whole table, or only the given ``partitions``. A listed partition that receives no
        rows becomes empty. ``keeping`` holds additional rows read directly from this table's files, which are
        already grouped by partition and need no shuffle.
        """
        base = self.current()
        partition_folders = {
            value: [folder] for value, folder in self._write_files(df, keeping).items()
        }
        if partitions is not None:
            replaced_partitions = {str(value) for value in partitions}
            if unexpected_partitions := sorted(
                partition_folders.keys() - replaced_partitions
            ):
                raise ValueError(
                    f"Rows fall into partitions that are not being replaced: {unexpected_partitions}"
                )
            existing = base.stacks().items() if base else ()
            partition_folders |= {
                value: folders
                for value, folders in existing
                if value not in replaced_partitions
            }
        return _next_version(base, df, partition_folders, batch_id)

    def publish(self, version: Version) -> None:
        """Commit a written version, making it visible to readers."""
        self._folder.write_new_text(
            _version_file_path(version.number), json.dumps(asdict(version))
        )

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows without reading or rewriting existing data, except during compaction.

        When a partition exceeds ``MOST_FOLDERS``, its newest folders are compacted, applying ``combine`` if given. An
        older folder is included only once the newer ones reach a comparable size, so large ones are rarely rewritten.
        """
        base = self.current()
        partition_folders = base.stacks() if base else {}
        for value, folder in self._write_files(df, None).items():
            partition_folders.setdefault(value, []).append(folder)
        if to_compact := [
            self._pop_newest(folders)
            for folders in partition_folders.values()
            if len(folders) > MOST_FOLDERS
        ]:
            merged_df = self._read_folders(df.schema.toNullable(), to_compact)
            for value, folder in self._write_files(
                combine(merged_df) if combine else merged_df, None
            ).items():
                partition_folders[value].append(folder)
        self.publish(_next_version(base, df, partition_folders, batch_id))

    def consolidate(self) -> None:
        """Compact each partition into a single folder, as the catalog requires."""
        version = self.current()
        if version and version.appended:
            self.replace(
                self.read(version.appended), version.appended, version.batch_id
            )

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[object] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, in a single commit."""
        self.publish(self.write(df, partitions, batch_id))

    def unreferenced(self) -> list[str]:
        """List folders from superseded versions and uncommitted writes, safe to delete once no job uses the table."""
        version = self.current()
        live_folders = (
            {folder for folders in version.stacks().values() for folder in folders}
            if version
            else set()
        )
        live_writes = {folder.partition("/")[0] for folder in live_folders}
        all_writes = {
            name for name in self._folder.names("") if name.startswith("write=")
        }
        live_write_folders = {
            folder
            for write_dir in live_writes
            for folder in self._folders_of(write_dir).values()
        }
        return sorted(
            f"{self.location}/{folder}"
            for folder in (all_writes - live_writes)
            | (live_write_folders - live_folders)
        )

    def _read_folders(
        self, schema: StructType, folder_groups: Iterable[list[str]]
    ) -> DataFrame:
        paths = [
            f"{self.location}/{folder}"
            for folders in folder_groups
            for folder in folders
        ]
        if not paths:
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.location)
            .parquet(*paths)
            .selectExpr(schema.names)
        )

    def _pop_newest(self, folders: list[str]) -> list[str]:
        """Pop the newer half of the folders, then older ones while each is at most twice the total size popped."""
        popped = [folders.pop() for _ in range(len(folders) // 2 + 1)]
        total_size = sum(map(self._folder.size, popped))
        while (
            folders and (next_size := self._folder.size(folders[-1])) <= 2 * total_size
        ):
            popped = [*popped, folders.pop()]
            total_size = total_size + next_size
        return popped

    def _write_files(self, df: DataFrame, keeping: DataFrame | None) -> dict[str, str]:
        write_dir = f"write=w{uuid.uuid4().hex[:16]}"
        if self.partition_by and self._rebalance:
            # Rebalancing splits large partitions into evenly sized files and coalesces small ones into shared tasks.
            df = df.hint("rebalance", self.partition_by)
        if keeping is not None:
            df = df.unionByName(keeping)
        if sort_columns := [
            name for name in (self.partition_by, *self._sort_by) if name
        ]:
            df = df.sortWithinPartitions(sort_columns)
        df.write.parquet(f"{self.location}/{write_dir}", partitionBy=self.partition_by)
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> dict[str, str]:
        if not self.partition_by:
            return {UNPARTITIONED_KEY: write_dir}
        prefix = f"{self.partition_by}="
        partition_dirs = sorted(
            name for name in self._folder.names(write_dir) if name.startswith(prefix)
        )
        return {
            name.removeprefix(prefix): f"{write_dir}/{name}" for name in partition_dirs
        }


def _version_file_path(number: int) -> str:
    return f"{VERSIONS_FOLDER}/{number:010d}.json"


def _next_version(
    base: Version | None,
    df: DataFrame,
    partition_folders: dict[str, list[str]],
    batch_id: int | None,
) -> Version:
    """Build the next version. Non-streaming writes keep the last batch ID so that replays are still detected."""
    base_folders = {
        value: folders[0] for value, folders in partition_folders.items() if folders
    }
    appended_folders = {
        value: folders[1:]
        for value, folders in partition_folders.items()
        if folders[1:]
    }
    last_batch_id = base.batch_id if base and batch_id is None else batch_id
    return Version(
        base.number + 1 if base else 1,
        df.schema.jsonValue(),
        base_folders,
        last_batch_id,
        appended_folders,
    )
