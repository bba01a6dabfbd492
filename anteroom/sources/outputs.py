"""Output directories of plain Parquet tables that hide incomplete runs from readers.

A job stages its tables in ``_attempt-<random>`` and, once all are complete, commits them by renaming that directory
to ``run-<number>``. Tables that grow across runs are appended to at ``<output>/<table>``. Nothing is ever
deleted, so retention of old runs is left to the owner. Only one job may write to an output at a time.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from anteroom.operators.tables import align_columns
from anteroom.scale.lineage import new_persistent_path
from anteroom.sources.files import HadoopFileSystem
from anteroom.sources.schemas import create_empty_df

_HASHED_VALUE_PREFIX = "__SHA256__"

# Each task commits its own files. The default committer would also commit files staged by an interrupted attempt.
_DIRECT_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


@dataclass(frozen=True)
class PartitionedTable:
    """A table to be written partitioned by a string column, and optionally sorted.

    Spark escapes partition values in directory names. Values that cannot be represented, such as empty or very
    long strings, are replaced by a hash. The hidden ``_names`` table maps the hashes back to the original values.
    """

    rows: DataFrame
    column: str = "item_type"
    sorted_by: str | None = None

    def folder_name(self) -> Column:
        value = F.col(self.column)
        # An escaped character takes three bytes, and file names are limited to 255 bytes.
        escaped_length = F.octet_length(value) + 2 * F.regexp_count(
            value, F.lit(r"[\p{Cntrl}\p{Punct}&&[^-_.]]")
        )
        is_too_long = (F.octet_length(value) > 64) & (
            escaped_length > 254 - len(self.column)
        )
        is_reserved = (
            value.isin("", "__HIVE_DEFAULT_PARTITION__")
            | value.startswith(_HASHED_VALUE_PREFIX)
            | value.contains("\0")
        )
        return F.when(
            is_too_long | is_reserved,
            F.concat(F.lit(_HASHED_VALUE_PREFIX), F.sha2(value, 256)),
        ).otherwise(value)


type Table = DataFrame | PartitionedTable


def side_by_side(spark: SparkSession, writes: Sequence[Callable[[], None]]) -> None:
    """Run independent writes concurrently, so one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    for future in futures:
        future.result()


class _TableDirectory:
    def __init__(self, spark: SparkSession, files: HadoopFileSystem, folder: str):
        self.spark = spark
        self.folder = folder
        self._files = files

    def has(self, name: str) -> bool:
        """Return whether the directory contains a table with this name."""
        return self._files.exists(f"{self.folder}/{name}")

    def names_in(self, subdir: str = "") -> list[str]:
        """List the entry names in this directory or one of its subdirectories."""
        return self._files.names_in(f"{self.folder}/{subdir}")

    def _read(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        layout = json.loads(self._files.read_text(f"{path}/_layout.json"))
        schema = StructType.fromJson(layout["schema"])
        partition_col = layout["split_by"]
        df = self.spark.read.schema(schema).parquet(path)
        if partition_col and self.has(f"{name}/_names"):
            mapping_df = self.spark.read.schema("_folder string, _name string").parquet(
                f"{path}/_names/digests"
            )
            df = df.join(mapping_df, F.col(partition_col) == F.col("_folder"), "left")
            df = df.withColumn(partition_col, F.coalesce("_name", partition_col))
        return df.to(schema.toNullable()) if partition_col else df


class Run(_TableDirectory):
    """The output tables of a single job run, either committed or in progress."""

    def __init__(
        self, spark: SparkSession, files: HadoopFileSystem, folder: str, number: int
    ):
        super().__init__(spark, files, folder)
        self.number = number

    def write(self, **tables: Table) -> None:
        """Write independent tables concurrently."""
        side_by_side(
            self.spark,
            [partial(self._write, name, table) for name, table in tables.items()],
        )

    def write_divided(
        self, df: DataFrame, table_col: str, names: Sequence[str]
    ) -> None:
        """Write several tables with the same schema in one pass. ``table_col`` names each row's target table."""
        staging_dir = f"{self.folder}/_{'-'.join(names)}"
        df.withColumnRenamed(table_col, "_table").write.partitionBy("_table").parquet(
            staging_dir
        )
        for name in names:
            if self._files.exists(f"{staging_dir}/_table={name}"):
                self._files.rename(
                    f"{staging_dir}/_table={name}", f"{self.folder}/{name}"
                )
            self._describe(name, df.drop(table_col).schema, None)

    def read(self, name: str) -> DataFrame:
        """Read a table with the schema it was written with, even if it is empty."""
        return self._read(name)

    def _write(self, name: str, table: Table) -> None:
        path = f"{self.folder}/{name}"
        if isinstance(table, PartitionedTable):
            self._write_split(path, table)
            self._describe(name, table.rows.schema, table.column)
        else:
            table.write.parquet(path)
            self._describe(name, table.schema, None)

    def _write_split(self, path: str, table: PartitionedTable) -> None:
        df = table.rows.withColumn(table.column, table.folder_name())
        if table.sorted_by:
            df = df.orderBy(table.column, table.sorted_by)
        df.write.partitionBy(table.column).parquet(path)
        if any(
            entry.startswith(f"{table.column}={_HASHED_VALUE_PREFIX}")
            for entry in self._files.names_in(path)
        ):
            mapping_df = table.rows.select(
                table.folder_name().alias("_folder"), F.col(table.column).alias("_name")
            )
            mapping_df.filter("_folder <> _name").distinct().write.parquet(
                f"{path}/_names/digests"
            )

    def _describe(
        self, name: str, schema: StructType, partition_col: str | None
    ) -> None:
        layout = {"schema": schema.jsonValue(), "split_by": partition_col}
        self._files.create_text(
            f"{self.folder}/{name}/_layout.json", json.dumps(layout)
        )


class Output(_TableDirectory):
    """The numbered runs of one job. ``folder`` defaults to a new directory under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        folder = str(folder).rstrip("/") if folder else new_persistent_path(spark)
        super().__init__(spark, HadoopFileSystem(spark, folder), folder)

    def numbers(self) -> list[int]:
        """Return the committed run numbers in ascending order."""
        matches = (re.fullmatch(r"run-(\d+)", name) for name in self.names_in())
        return sorted(int(match[1]) for match in matches if match)

    def run(self, number: int) -> Run:
        """Return the run with the given number."""
        return Run(self.spark, self._files, f"{self.folder}/run-{number:06d}", number)

    def latest(self) -> Run:
        """Return the committed run with the highest number."""
        run_numbers = self.numbers()
        if not run_numbers:
            raise FileNotFoundError(f"no finished run in {self.folder}")
        return self.run(run_numbers[-1])

    @contextmanager
    def new_run(self, number: int | None = None) -> Iterator[Run]:
        """Stage a run and commit it if the block exits without an error. ``number`` defaults to the next run number."""
        number = max(self.numbers(), default=-1) + 1 if number is None else number
        run = Run(
            self.spark, self._files, f"{self.folder}/_attempt-{uuid4().hex}", number
        )
        yield run
        final_path = self.run(number).folder
        self._files.rename(run.folder, final_path)
        run.folder = final_path

    def publish(self, **tables: Table) -> Run:
        """Write independent tables and commit them as the next run."""
        with self.new_run() as run:
            run.write(**tables)
        return run

    def export(self, name: str, table: Table) -> None:
        """Publish a table as the next run and move it to ``<output>/<name>``, backing up the old table in that run.

        If the move fails, the old table is restored. If the process crashes between the renames, ``read`` returns
        the new table.
        """
        run = self.publish(**{name: table})
        target_path = f"{self.folder}/{name}"
        backup_path = f"{run.folder}/_displaced"
        try:
            if self.has(name):
                self._files.rename(target_path, backup_path)
            self._files.rename(f"{run.folder}/{name}", target_path)
        finally:
            if run.has("_displaced") and not self.has(name):
                self._files.rename(backup_path, target_path)

    def read(self, name: str) -> DataFrame:
        """Read an exported table, falling back to the table of the same name in the latest run."""
        return self._read(name) if self.has(name) else self.latest().read(name)

    def append(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append rows to ``<output>/<name>``. If ``keys`` is given, skip existing keys so retries are idempotent."""
        if keys and self.has(name):
            existing_keys_df = self.read_all(df.select(*keys).schema, name)
            df = align_columns(df.join(existing_keys_df, list(keys), "left_anti"), df)
        writer = df.write.options(**_DIRECT_COMMIT_OPTIONS)
        writer.parquet(
            f"{self.folder}/{name}",
            mode="append",
            partitionBy=list(partition_by) or None,
        )

    def read_all(self, schema: StructType | str, *names: str) -> DataFrame:
        """Read all rows appended to the named tables using ``schema``. Return an empty DataFrame if none exist."""
        empty_df = create_empty_df(self.spark, schema)
        paths = [f"{self.folder}/{name}" for name in names if self.has(name)]
        return (
            align_columns(
                self.spark.read.schema(empty_df.schema).parquet(*paths), empty_df
            )
            if paths
            else empty_df
        )
