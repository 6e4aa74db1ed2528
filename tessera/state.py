"""Where iterative and incremental jobs keep their state, and how they resume.

Jobs save one Parquet folder per round. A round counts as finished once Spark has
written the folder's ``_SUCCESS`` marker, so a run that stops midway resumes from the
last finished round; a half-written folder is simply written again. Reading the saved
round back also cuts the plan's lineage, so loops do not grow their plans.

State lives under the folder the cluster names in ``spark.checkpoint.dir`` (or the one
set with ``SparkContext.setCheckpointDir``), which must be shared storage on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Without a configured one it is a folder in the session's warehouse, which driver and
    executors share like the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/tessera-state").rstrip("/")


def new_state_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/tessera/{job}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files under ``path``."""
    fs, hpath = _fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in the folder ``path``; none if it does not exist."""
    fs, hpath = _fs(spark, path)
    return [str(f.getPath().getName()) for f in fs.listStatus(hpath)] if fs.exists(hpath) else []


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when Spark finished writing ``folder``."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    jvm = spark.sparkContext._jvm
    text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return str(text)


class RoundStore:
    """Numbered Parquet snapshots of a loop's state, one folder per round."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folder(self, name: str, round_no: int) -> str:
        return f"{self.root}/{name}/round={round_no:05d}"

    def done(self, name: str, round_no: int) -> bool:
        return is_complete(self.spark, self.folder(name, round_no))

    def save(self, name: str, round_no: int, df: DataFrame) -> DataFrame:
        """Write one round and return it read back from storage."""
        path = self.folder(name, round_no)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def save_observed(self, name: str, round_no: int, df: DataFrame, **metrics: Column) -> dict:
        """Write one round and return aggregate ``metrics`` gathered while writing it.

        The metrics ride along the write (``DataFrame.observe``), so no second pass over
        the data is needed to learn, say, how many rows the round produced.
        """
        observation = Observation(f"{name}-{round_no}-{uuid.uuid4().hex[:8]}")
        observed = df.observe(observation, *[expr.alias(key) for key, expr in metrics.items()])
        observed.write.mode("overwrite").parquet(self.folder(name, round_no))
        return dict(observation.get)

    def size(self, name: str, round_no: int) -> int:
        """Bytes on storage of a saved round."""
        return folder_bytes(self.spark, self.folder(name, round_no))

    def load(self, name: str, round_no: int) -> DataFrame:
        return self.spark.read.parquet(self.folder(name, round_no))

    def last_done(self, name: str, upto: int) -> int | None:
        """Highest finished round in 0..upto, or None when none is finished."""
        for r in range(upto, -1, -1):
            if self.done(name, r):
                return r
        return None

    def write_note(self, name: str, text: str) -> None:
        write_marker(self.spark, f"{self.root}/{name}", text)

    def read_note(self, name: str) -> str | None:
        return read_marker(self.spark, f"{self.root}/{name}")
