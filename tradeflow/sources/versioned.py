"""Folders of numbered table versions on any Hadoop file system.

A table that is rewritten as a whole (a small manifest, for instance) is kept
as ``{root}/v=000001``, ``{root}/v=000002``, …  A new version is written next
to the old ones and becomes current only once Spark's commit has finished, so
a reader never sees a half-written table and an interrupted write leaves the
previous version current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, uri: str) -> bool:
    """Whether ``uri`` exists on its file system."""
    fs, path = _fs(spark, uri)
    return bool(fs.exists(path))


def versions(spark: SparkSession, root: str, committed: bool = True) -> list[int]:
    """Version numbers under ``root``, ascending; only committed ones unless ``committed=False``."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and name[2:].isdigit() and (
                not committed or fs.exists(st.getPath().suffix("/_SUCCESS"))):
            out.append(int(name[2:]))
    return sorted(out)


def latest(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest committed version under ``root``, or None."""
    v = versions(spark, root)
    return f"{root.rstrip('/')}/v={v[-1]:06d}" if v else None


def write_next(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version under ``root``; returns its folder.

    The number is above every folder present, committed or not, so a folder
    left by an interrupted attempt is never written into.
    """
    spark = df.sparkSession
    v = versions(spark, root, committed=False)
    target = f"{root.rstrip('/')}/v={(v[-1] + 1 if v else 1):06d}"
    df.write.mode("errorifexists").parquet(target)
    return target
