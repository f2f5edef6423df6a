"""Session settings and the shared folder for checkpoints and written intermediate tables."""

from __future__ import annotations

import uuid
from hashlib import sha256

from pyspark.sql import SparkSession

# Settings the jobs rely on; a cluster deployment sizes the partition counts for its data.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "amicus", master: str | None = None) -> SparkSession:
    """A session with adaptive execution and UTC time, for the command-line jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables, which the driver and all executors can reach.

    That is the cluster's ``spark.checkpoint.dir``, or where none is set a folder in the warehouse.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (folder or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the shared folder for one run's written tables."""
    return f"{shared_folder(spark)}/amicus/{name}-{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """The folder that a job keeps between runs over the same ``inputs``, under the shared folder.

    It follows from the paths of the inputs, their sizes and when they were last changed, so a later run
    finds what an earlier one stored, and other or changed input never meets it.
    """
    said = []
    for one in inputs:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(one)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        size, status = fs.getContentSummary(path), fs.getFileStatus(path)
        said.append((one, size.getLength(), size.getFileCount(), status.getModificationTime()))
    return f"{shared_folder(spark)}/amicus/jobs/{job}-{sha256(repr(said).encode()).hexdigest()[:32]}"


class RoundTables:
    """Write each round of an iterative job as a table under the shared folder and read it back.

    Reading a written table cuts the lineage and resets the optimizer's size estimates, which
    otherwise compound from round to round. The run's folder is created here and removed by
    :meth:`close`; nothing outside it is touched.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_path(spark, name)
        self.n = 0
        self.tables = []

    def cut(self, df):
        self.n += 1
        path = f"{self.root}/round-{self.n:05d}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def cut_by(self, df, column: str, merge=lambda rows: rows):
        """Like :meth:`cut`, in buckets of ``column``: joins on it in every later round leave the table in place.

        ``merge`` is applied once rows of one ``column`` lie together, so grouping by it and more moves nothing again.
        """
        self.n += 1
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        name = f"round_{uuid.uuid4().hex}"
        self.tables.append(name)
        dealt = merge(df.repartition(buckets, column)).write.bucketBy(buckets, column)
        dealt.option("path", f"{self.root}/round-{self.n:05d}").saveAsTable(name)
        return self.spark.table(name)

    def close(self) -> None:
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            fs.delete(path, True)

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        self.close()
        return False


def materialize(df, name: str):
    """Write ``df`` once under the shared folder and return the table read back.

    For inputs that several later jobs read (a model's training examples, say): they are
    computed once instead of once per job, and a lost executor cannot force a recomputation.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
