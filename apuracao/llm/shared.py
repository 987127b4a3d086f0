"""Intermediate tables below the checkpoint folder, which driver and executors share, and running top lists."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from apuracao.session import ensure_checkpoint_dir


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """URI of a folder of its own below the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root if '://' in root or root.startswith('file:') else 'file://' + root}/{name}-{uuid.uuid4().hex}"


# Whether Spark deletes the files of a query's shuffles as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Intermediate tables of one job, deleted when its ``with`` block ends.

    Inputs that are read more than once are written as Parquet.  Like a
    checkpoint, that outlives lost executors.  Compressed columns take less
    disk than checkpointed rows, and Spark knows the size of what it reads.
    As no later step reads an earlier one's shuffles, those go at once.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folders: list[str] = []

    def written(self, df: DataFrame) -> DataFrame:
        """``df`` written once; readable until the block ends."""
        folder = new_shared_folder(self.spark, "step")
        self.folders.append(folder)
        return _written(df, folder)

    def drop(self, upto: int = 0) -> None:
        """Deletes all tables written so far but the first ``upto``."""
        for folder in self.folders[upto:]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        del self.folders[upto:]

    def __enter__(self) -> Scratch:
        self.cleanup = self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        return self

    def __exit__(self, *error: object) -> None:
        self.spark.conf.set(SHUFFLE_CLEANUP, self.cleanup)
        self.drop()


def _written(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def written(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet and kept, for results that outlast the job's own steps."""
    return _written(df, new_shared_folder(df.sparkSession, "step"))


def merge_best(best: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` first of the ``best`` rows (score, id) and new ones, by score and then by smaller id."""
    if len(scores) > 4 * count:
        few = scores >= np.partition(scores, -count)[-count]
        scores, ids = scores[few], ids[few]
    rows = np.concatenate((best, np.stack((scores, ids), axis=1)))
    return rows[np.lexsort((rows[:, 1], -rows[:, 0]))[:count]]
