"""Session helpers: where to cut lineage.

Long plans are cut with ``DataFrame.checkpoint()``, which writes to the shared
folder the cluster names in ``spark.checkpoint.dir``.  Where that setting is
missing, as in a local session, checkpoints go below the session's warehouse
folder, which every executor of a session shares.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder: the context's, else the configured one, else one below the warehouse."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(folder or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
        current = sc.getCheckpointDir()
    return current


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably in the checkpoint folder and read it from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint folder for a job's own outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the checkpoint folder and read it back.

    Unlike a checkpoint the copy is compressed and readers prune its columns.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks_for(spark: SparkSession, rows: int, share: int = 500_000) -> int:
    """Tasks over which to deal ``rows`` so that none gets much more than ``share``, however many there are."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // share))


def discard(df: DataFrame) -> None:
    """Delete the files of a table that ``stored`` wrote in this session, once nothing reads it any more."""
    spark = df.sparkSession
    for file in {f.rsplit("/", 1)[0] for f in df.inputFiles()}:
        if file.startswith(checkpoint_root(spark).rstrip("/") + "/"):
            path = spark._jvm.org.apache.hadoop.fs.Path(file)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
