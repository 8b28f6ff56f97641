"""Writers for statement rows, documents and tables.

All writers go through Spark's file commit protocol, so a task lost mid-write
is retried without leaving partial files in the committed output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_rows(df: DataFrame, path: str, partition_by: list[str] | None = None,
               mode: str = "overwrite", fmt: str = "parquet") -> str:
    """Write a flat result as a Parquet folder, optionally partitioned."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_documents(df: DataFrame, path: str, column: str = "document") -> str:
    """Write one JSON document per line of text."""
    df.select(column).write.mode("overwrite").text(path)
    return path


def write_month_partitioned(df: DataFrame, path: str, month_col: str = "month_start",
                            mode: str = "overwrite") -> str:
    """Write a table partitioned by month.

    Rows are clustered by month before the write (a ``rebalance``), so each
    task writes few files per month directory; adaptive execution splits a
    month too large for one task and merges small ones, so a month never
    lands whole in one task.
    """
    (df.hint("rebalance", month_col)
       .write.mode(mode).partitionBy(month_col).parquet(path))
    return path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state put their files there.  On
    a local master with no setting, a private temporary folder is set, as in
    tests; on a cluster the setting is required.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        import tempfile
        root = tempfile.mkdtemp(prefix="meterledger-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/meterledger/{name}-{uuid.uuid4().hex[:12]}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds anything, in any store that Spark reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(folder) and len(system.listStatus(folder)) > 0
