"""Atomic multi-table commits for job output.

Each table version is a plain directory, `<output>/<table>/v<number>-<attempt>`. Once all of a job's tables
are written, a small manifest in `<output>/_commits` makes them current. An append-only log is the directory
`<output>/<table>`, where each committed append is a `batch=<number>` partition. Nothing is overwritten
or deleted, so an interrupted job leaves the last commit intact. A keyed log is a changelog: the table's
current state is the latest row for each key.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from backshop.operators.keyed import last_per_key
from backshop.plans.lineage import new_scratch_path
from backshop.sources.files import Folder

# Make text formats preserve microsecond precision and ignore the session time zone.
TEXT_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

# Partition column for logs, holding the number of the commit that appended the row.
BATCH = "batch"

_PARQUET_CODEC_KEY = "spark.sql.parquet.compression.codec"


@dataclass(frozen=True)
class Layout:
    """A table's partitioning, sort order and file format."""

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    format: str = "parquet"

    def write(self, df: DataFrame, path: str) -> None:
        """Append a DataFrame to `path` using this layout."""
        if self.partition_by:
            # Rebalance to write few files per partition while splitting skewed partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.format(self.format).options(
            **TEXT_OPTIONS, ignoreNullFields=False
        )
        if self.format == "parquet":
            # Snappy, Spark's default, does not shrink IDs and digests, which make up most of a table.
            writer = writer.option(
                "compression", df.sparkSession.conf.get(_PARQUET_CODEC_KEY, "zstd")
            )
        writer.partitionBy(*self.partition_by).mode("append").save(path)


DEFAULT_LAYOUT = Layout()


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry. `folders` lists its data directories, relative to the output directory."""

    schema: dict
    format: str
    folders: list[str]
    keys: list[str] = field(default_factory=list)


class Output:
    """A job's output directory as of its latest commit. Defaults to a scratch directory if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark, "output")
        self._folder = Folder(spark, self.path)
        self.commits = self._count_commits()
        manifest = (
            json.loads(self._folder.read(_manifest_path(self.commits - 1)))
            if self.commits
            else {}
        )
        self._adopt(manifest)

    def folders(self, name: str) -> list[str]:
        """Return the directories that hold a table's committed files, for use by any reader."""
        if name not in self.tables:
            raise KeyError(
                f"{self.path} has no table {name!r}, only {sorted(self.tables)}"
            )
        return [f"{self.path}/{folder}" for folder in self.tables[name].folders]

    def read(self, name: str) -> DataFrame:
        """Read a table's committed rows. For a keyed log, return the latest row per key."""
        folders = self.folders(name)
        table = self.tables[name]
        if not table.keys:
            return self.scan(folders, table)
        changelog_df = self.spark.read.schema(_schema_with_batch(table)).parquet(
            *folders
        )
        return last_per_key(changelog_df, table.keys, BATCH).select(
            changelog_df.drop(BATCH).columns
        )

    def read_addition(self, name: str, commit_id: int) -> DataFrame:
        """Read the rows appended to a log by a single commit."""
        return self.scan(
            [f"{self.path}/{_batch_partition_path(name, commit_id)}"], self.tables[name]
        )

    def follow(self, name: str) -> DataFrame:
        """Stream an existing log from the beginning, including the `BATCH` column."""
        return self.spark.readStream.schema(
            _schema_with_batch(self.tables[name])
        ).parquet(f"{self.path}/{name}")

    def scan(self, paths: list[str], table: StoredTable) -> DataFrame:
        """Read the given directories using the table's schema and format."""
        schema = StructType.fromJson(table.schema)
        return self.spark.read.load(
            paths, table.format, schema, **TEXT_OPTIONS
        ).selectExpr(*schema.names)

    def export(self, path: str, *names: str) -> None:
        """Export snapshots of the named tables (default: all) to new `<path>/<name>.parquet` directories, for use as inputs."""
        for name in names or self.tables:
            self.read(name).write.parquet(f"{path}/{name}.parquet")

    def not_yet_in(self, name: str, df: DataFrame, *keys: str) -> DataFrame:
        """Anti-join `df` against a table on `keys`. Returns all rows if the table does not exist yet."""
        return (
            df.join(self.read(name), list(keys), "left_anti")
            if name in self.tables
            else df
        )

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Collect writes and commit them atomically if the block and every write succeed."""
        with ThreadPoolExecutor() as pool:
            commit = Commit(self, pool)
            yield commit
            commit.wait()
        tables = {
            name: asdict(table) for name, table in (self.tables | commit.tables).items()
        }
        manifest = {
            "position": commit.position,
            "tables": tables,
            "additions": commit.additions,
        }
        self._folder.create(_manifest_path(self.commits), json.dumps(manifest))
        self.commits += 1
        self._adopt(manifest)

    def _adopt(self, manifest: dict) -> None:
        """Load a manifest and move its staged log partitions into place if the writer has not yet done so."""
        self.position: dict = manifest.get("position", {})
        self.tables = {
            name: StoredTable(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        for staging_dir, target_dir in manifest.get("additions", {}).items():
            if not (
                self._folder.reveal(staging_dir, target_dir)
                or self._folder.exists(target_dir)
            ):
                raise OSError(
                    f"{self.path}/{staging_dir} is committed but could not be renamed to {target_dir}"
                )

    def _count_commits(self) -> int:
        """Count commits by binary search, since a stream may produce too many manifests to list."""
        upper_bound = 1
        while self._folder.exists(_manifest_path(upper_bound - 1)):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            key=lambda commit_id: not self._folder.exists(_manifest_path(commit_id)),
        )


class Commit:
    """The concurrent writes of one commit, at most one per table. Each returns a future of the rows written.

    `position` holds JSON metadata, such as a stream's batch ID, that is committed along with the writes.
    """

    def __init__(self, output: Output, pool: ThreadPoolExecutor):
        self.tables: dict[str, StoredTable] = {}
        self.additions: dict[str, str] = {}
        self.position = dict(output.position)
        self.output = output
        self.number = output.commits
        self._pool = pool
        self.version = f"v{self.number:010d}-{uuid4().hex[:12]}"
        self._writes: list[Future] = []

    def replace(
        self,
        name: str,
        data: DataFrame | Iterable[DataFrame],
        layout: Layout = DEFAULT_LAYOUT,
    ) -> Future[DataFrame]:
        """Replace a table's contents with one or more DataFrames."""
        version_dir = f"{name}/{self.version}"
        return self.start(self._write, name, data, layout, version_dir, version_dir, ())

    def append(
        self,
        name: str,
        data: DataFrame | Iterable[DataFrame],
        layout: Layout = DEFAULT_LAYOUT,
        keys: Sequence[str] = (),
    ) -> Future[DataFrame]:
        """Append one or more DataFrames to a log. The result is only readable until the commit completes.

        If `keys` is given, rows are upserted by key, and each key may appear at most once in `data`.
        """
        staging_dir = f"_drafts/{name}/{self.version}"
        self.additions[staging_dir] = _batch_partition_path(name, self.number)
        return self.start(self._write, name, data, layout, staging_dir, name, keys)

    def folder(self, name: str) -> str:
        """Return a new directory path for a non-table artifact. The path is committed as `position[name]`."""
        self.position[name] = f"{self.output.path}/{name}/{self.version}"
        return self.position[name]

    def start(self, func: Callable, *args: object) -> Future:
        """Submit a function to the thread pool. The commit waits for it to finish."""
        self._writes.append(
            self._pool.submit(inheritable_thread_target(self.output.spark)(func), *args)
        )
        return self._writes[-1]

    def wait(self) -> None:
        """Wait for all writes, re-raising the first failure in submission order."""
        for future in self._writes:
            future.result()

    def _write(
        self,
        name: str,
        data: DataFrame | Iterable[DataFrame],
        layout: Layout,
        write_dir: str,
        table_dir: str,
        keys: Sequence[str],
    ) -> DataFrame:
        path = f"{self.output.path}/{write_dir}"
        for df in [data] if isinstance(data, DataFrame) else data:
            layout.write(df, path)
            self.tables[name] = StoredTable(
                df.schema.jsonValue(), layout.format, [table_dir], list(keys)
            )
        return self.output.scan([path], self.tables[name])


def read_log_stream(
    spark: SparkSession, output_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    """Stream a log from the beginning, even if its writer has not started. Also supports Spark file sink output."""
    Folder(spark, str(output_dir)).make_folder(name)
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(f"{output_dir}/{name}")
    )


def _schema_with_batch(table: StoredTable) -> StructType:
    return StructType.fromJson(table.schema).add(BATCH, "long")


def _batch_partition_path(name: str, commit_id: int) -> str:
    return f"{name}/{BATCH}={commit_id:010d}"


def _manifest_path(commit_id: int) -> str:
    return f"_commits/{commit_id:010d}.json"
