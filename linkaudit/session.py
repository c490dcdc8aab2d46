"""Session-level helpers: the shared scratch folder and lineage cuts.

Jobs that store intermediate tables or cut lineage use the folder the cluster
names in ``spark.checkpoint.dir``.  Only a local-mode session without that
setting gets a fresh private folder, so tests and laptop runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Tables stored since the innermost open ``temporary_stages`` began.
_stored: ContextVar[list[str] | None] = ContextVar("stored", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a private one in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkaudit-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by the cluster; "
        "linkaudit stores intermediate tables there"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one stored table."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stage_path(spark: SparkSession, name: str) -> str:
    """A new path for an intermediate table, which an open ``temporary_stages`` deletes when it ends."""
    path = scratch_path(spark, name)
    if (stored := _stored.get()) is not None:
        stored.append(path)
    return path


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``cut_lineage`` and other steps store inside the block when it ends.

    Whatever is read after the block must have been written elsewhere.
    """
    stored: list[str] = []
    outer = _stored.set(stored)
    try:
        yield
    finally:
        _stored.reset(outer)
        for path in stored:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _parquet_storable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.NullType):
        return False
    if isinstance(dtype, T.StructType):
        return all(_parquet_storable(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _parquet_storable(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return _parquet_storable(dtype.keyType) and _parquet_storable(dtype.valueType)
    return True


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Store ``df`` as a Parquet table in the checkpoint folder; return it read back.

    One job computes and writes the rows (a reliable ``checkpoint`` would
    compute them twice), the stored files survive the loss of executors, and
    later plans see their real size, so adaptive execution can pick
    broadcast joins from it.  Types Parquet cannot hold fall back to a
    reliable checkpoint.
    """
    spark = df.sparkSession
    if not all(_parquet_storable(f.dataType) for f in df.schema.fields):
        checkpoint_root(spark)
        return df.checkpoint(eager=True)
    path = stage_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
