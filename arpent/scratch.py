"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from arpent.sources.folders import hadoop_location


def scratch_root(spark: SparkSession) -> str:
    """This application's part of `spark.checkpoint.dir`. Only a local session may do without that setting."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="arpent-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared scratch directory."""
    return posixpath.join(scratch_root(spark), uuid.uuid4().hex)


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path of the job output `name` under `out_dir`, which defaults to a new scratch directory."""
    return posixpath.join(out_dir or new_scratch_path(spark), name)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. Best for narrow results that are read in full."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, **options: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Best for large results that benefit from column pruning.

    The temporary directory is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession)
    df.write.options(**options).parquet(path)
    fs, hadoop_path = hadoop_location(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)
