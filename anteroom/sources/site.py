"""Readers for a site's tables, stored under one directory as ``<name>.parquet`` files or subdirectories."""

import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from anteroom.content_types import ContentTypes
from anteroom.sources import schemas


class Site:
    """Reads a site's tables and validates them against their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a full table, including any columns beyond its declared schema."""
        df = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return (
            schemas.validate_schema(df, schemas.SITE_TABLES[name], name)
            if name in schemas.SITE_TABLES
            else df
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        path = f"{self.folder}/{name}.parquet"
        return stream_files(
            self.spark, path, schemas.SITE_TABLES[name], files_per_batch
        )

    @cached_property
    def types(self) -> ContentTypes:
        """The site's content type configuration."""
        return ContentTypes(self.table("content_types"))


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file or a directory of Parquet files, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches only that file.
    return reader.parquet(re.sub(r"([^/]+)/*$", r"{\1}", path))
