"""Session construction and the shared checkpoint location."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "wellspring",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster, ``master`` is left to ``spark-submit``; locally tests pass
    ``local[N]`` and a small shuffle partition count.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster must name a folder there that the driver and every executor see.
    Only a session whose executors run inside the driver (``local[...]``) gets a
    private folder when the setting is absent; any other session is refused.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="wellspring-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for written intermediate tables."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}"


def write_scratch(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table in the shared checkpoint folder and read it back.

    The result no longer depends on the lineage of ``df``, so a lost executor
    costs at most a reread. The folder is cleared along with the checkpoints.
    """
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame, id_column: str) -> tuple[DataFrame, str]:
    """``df`` with a column of numbers that no two rows share, and that column's name.

    That is ``id_column`` itself if no value is missing or repeated. Else rows are
    numbered under a name that ``df`` does not have yet, and written first, as a row
    would otherwise get another number each time it is read.
    """
    known = df.agg(F.count("*"), F.count_distinct(id_column)).first()
    if known[0] == known[1]:
        return df, id_column
    taken, name = {c.lower() for c in df.columns}, "row_key"
    while name in taken:
        name += "_"
    return write_scratch(df.withColumn(name, F.monotonically_increasing_id()), "keyed"), name


class ScratchTables:
    """Written intermediate tables that go together once nothing reads them any more.

    ``write`` works like ``write_scratch``. ``remove`` deletes the tables written
    through this object and nothing else, so what still reads them must be written first.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: list[str] = []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(self._spark, f"{name}-{uuid.uuid4().hex}")
        df.write.parquet(path)
        self._paths.append(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        hadoop = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        while self._paths:
            path = hadoop(self._paths.pop())
            path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
