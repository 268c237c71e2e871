"""Reading input tables and publishing output tables.

Input tables are Parquet read with a declared schema. Output tables are
written as immutable versions under a table folder: a new build writes a new
version and becomes visible only once its write has committed, so readers of
the previous version are never disturbed and a failed build leaves the
previous table in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse import schemas


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one Parquet input table ``<location>/<name>.parquet`` with its declared schema."""
    schema = schemas.TABLES[name]
    df = spark.read.parquet(f"{location}/{name}.parquet")
    # Cast to the declared types so that files written with other physical types still fit.
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Scan one of the five raw resource tables."""
    if table not in schemas.RAW:
        raise ValueError(f"not a raw resource table: {table}")
    return read_table(spark, location, table)


def load_code_set(spark: SparkSession, path: str) -> DataFrame:
    """Chronic-condition code set from a CSV file with a header or from Parquet."""
    if path.endswith(".csv"):
        return spark.read.csv(path, header=True, schema=schemas.CHRONIC_CODES)
    return spark.read.schema(schemas.CHRONIC_CODES).parquet(path)


def read_features_csv(spark: SparkSession, path: str) -> DataFrame:
    """A labelled feature table from CSV files with a header, typed by the declared schema.

    The rows are taken as they are: unlike the training set built from the
    care gaps, no minimum days since the last result is applied. A value
    that does not fit its type fails the read rather than becoming NULL.
    """
    return (spark.read.schema(schemas.TRAINING_FEATURES).option("header", True)
            .option("mode", "FAILFAST").csv(path))


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for this library's outputs on storage the whole cluster shares.

    It lies under ``carepulse.work.dir`` when set, else under the session's
    ``spark.checkpoint.dir``, else under the SQL warehouse folder. On a
    cluster, a warehouse on a machine's own disk is an error.
    """
    base = (spark.conf.get("carepulse.work.dir", None)
            or spark.conf.get("spark.checkpoint.dir", None))
    if base is None:
        base = spark.conf.get("spark.sql.warehouse.dir")
        if base.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set carepulse.work.dir to a folder that all executors share")
    return "/".join([base.rstrip("/"), "carepulse", *parts])


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run, unique even when runs overlap."""
    return work_dir(spark, "runs", uuid.uuid4().hex, *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; one under :func:`work_dir` only when none is set."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    path = spark.conf.get("spark.checkpoint.dir", None) or work_dir(spark, "checkpoints")
    sc.setCheckpointDir(path)
    return path


class _FS:
    """Minimal Hadoop FileSystem access through the session's JVM."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path = jvm.org.apache.hadoop.fs.Path(path)
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._path.getFileSystem(conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return self.fs.exists(self.path(p))

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p))]


class TableStore:
    """Versioned Parquet tables under one root folder.

    ``write`` puts each build in ``<root>/<name>/v<sequence>-<id>``; ``read``
    returns the newest version whose write committed (it has ``_SUCCESS``).
    The previous version stays readable until the new one is complete, and
    no version is ever overwritten in place.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, name: str) -> list[str]:
        fs = _FS(self.spark, self.root)
        table = f"{self.root}/{name}"
        done = [v for v in fs.children(table)
                if v.startswith("v") and fs.exists(f"{table}/{v}/_SUCCESS")]
        return sorted(done)

    def latest_path(self, name: str) -> str | None:
        versions = self._versions(name)
        return f"{self.root}/{name}/{versions[-1]}" if versions else None

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        versions = self._versions(name)
        sequence = int(versions[-1][1:13]) + 1 if versions else 1
        path = f"{self.root}/{name}/v{sequence:012d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def read(self, name: str) -> DataFrame:
        path = self.latest_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def exists(self, name: str) -> bool:
        return self.latest_path(name) is not None

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version and return the table read back from it."""
        path = self.write(name, df)
        return self.spark.read.parquet(path)
