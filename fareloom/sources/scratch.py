"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written there rather than cached on executors, so executor loss never
causes data loss or recomputation of a long or non-deterministic lineage.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fareloom.sources.files import OwnedFolder, StoragePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> StoragePath:
    """Return the checkpoint directory. Only local sessions may fall back to a temporary one, deleted on exit."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        temp_folder = OwnedFolder(spark, tempfile.mkdtemp(prefix="fareloom-"))
        temp_folder.remove_at_exit()
        sc.setCheckpointDir(temp_folder.path)
        path = sc.getCheckpointDir()
    return StoragePath(spark, path)


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Create an empty directory in shared storage. The caller is responsible for cleanup."""
    return OwnedFolder.create(get_checkpoint_folder(spark), prefix)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[StoragePath]:
    """Yield a temporary directory in shared storage and delete it when the context exits."""
    folder = create_scratch_folder(spark, "scratch")
    try:
        yield folder
    finally:
        folder.remove()


def materialize(df: DataFrame, folder: StoragePath | None = None) -> DataFrame:
    """Compute ``df`` once, write it as Parquet under ``folder`` and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics. If ``folder`` is
    omitted, the data is written to the checkpoint directory and deleted when the application exits.
    """
    spark = df.sparkSession
    if folder is None:
        folder = create_scratch_folder(spark, "result")
        folder.remove_at_exit()
    target = folder / f"rows-{uuid.uuid4().hex}"
    df.write.parquet(target.path)
    return spark.read.schema(df.schema).parquet(target.path)
