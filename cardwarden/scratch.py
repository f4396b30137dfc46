"""Store intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cardwarden.folders import TempFolder

_folders_in_scope: ContextVar[list[TempFolder] | None] = ContextVar(
    "folders_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. The session's settings are never changed.

    Only a local session may leave it unset. It then uses the folder in the environment variable
    ``CARDWARDEN_SCRATCH``, or else its own ``spark.sql.warehouse.dir``.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return os.environ.get("CARDWARDEN_SCRATCH") or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is deleted when the enclosing ``scope`` or the application exits."""
    return create_managed_folder(spark, purpose).location


def create_managed_folder(spark: SparkSession, purpose: str) -> TempFolder:
    """Like ``create_temp_folder``, but return a ``TempFolder`` so the caller can delete it early."""
    folder = TempFolder(spark, get_scratch_root(spark), f"cardwarden-{purpose}")
    if (scoped_folders := _folders_in_scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, computing it once and truncating its lineage.

    Unlike ``checkpoint()``, Parquet allows downstream column pruning and gives the optimizer accurate
    size statistics, so a small result is broadcast and a large one never is.
    """
    path = create_temp_folder(df.sparkSession, "rows")
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Use for jobs that persist their results elsewhere."""
    scoped_folders: list[TempFolder] = []
    token = _folders_in_scope.set(scoped_folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in scoped_folders:
            folder.remove()
