"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from anteroom.session import settings
from anteroom.sources.files import HadoopFileSystem

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory set by ``spark.checkpoint.dir``. Only local sessions default to a temp dir."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not configured_dir and not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="anteroom-"))
    return (configured_dir or context.getCheckpointDir()).rstrip("/")


def new_persistent_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory that is exempt from ``scratch_scope`` cleanup."""
    return f"{get_checkpoint_dir(spark)}/anteroom-{uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory, cleaned up by the enclosing ``scratch_scope``, if any."""
    return (
        f"{_scope.get()}/{uuid4().hex}" if _scope.get() else new_persistent_path(spark)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Data needed afterwards must be stored elsewhere."""
    checkpoint_dir = get_checkpoint_dir(spark)
    with HadoopFileSystem(spark, checkpoint_dir).temporary_folder(
        checkpoint_dir
    ) as scratch_dir:
        token = _scope.set(scratch_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def releases_scratch[**P, R](job: Callable[P, R]) -> Callable[P, R]:
    """Decorate a DataFrame job to run in a ``scratch_scope``. Its return value must read only from its output."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        df = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        )
        with scratch_scope(df.sparkSession):
            return job(*args, **kwargs)

    return wrapper


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so it can be reused without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_partitioning(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving partitioning and sort order so compatible joins and windows avoid a shuffle.

    Adaptive query execution is disabled because an adaptive plan propagates neither to its checkpoint.
    """
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint_rows(df)


def materialize_to_disk(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, giving downstream joins accurate size statistics.

    A checkpoint inherits its plan's size estimate, which every join multiplies. A written table reports its actual
    size, so Spark can broadcast it if it is small and avoid shuffling the large side of the join.
    """
    path = path or new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parked_and_counted(df: DataFrame, *conditions: str) -> tuple[DataFrame, list[int]]:
    """Materialize a DataFrame to disk and count the rows matching each SQL condition in the same pass."""
    observation = Observation()
    metrics = {f"count{index}": condition for index, condition in enumerate(conditions)}
    materialized = materialize_to_disk(
        df.observe(
            observation,
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in metrics.items()
            ),
        )
    )
    return materialized, [observation.get[name] for name in metrics]
