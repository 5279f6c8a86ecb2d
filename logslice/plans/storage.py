"""Folders a job keeps between steps: checkpoint location and own scratch tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for job state and intermediate tables.

    This is the cluster's checkpoint folder (``spark.checkpoint.dir``). Only
    where Spark runs on one machine may it be unset; the folder is then in the
    SQL warehouse. On a cluster that is an error, as executors may not share it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_logslice")
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")


def checkpointed(rows: DataFrame) -> DataFrame:
    """The rows, stored in the shared checkpoint folder, for results that are read more than once."""
    checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small commit marker: write a uniquely named file, then rename it into place.

    A marker is never replaced: if ``path`` already exists the new file (made
    here) is removed and ``FileExistsError`` is raised.
    """
    fs, hpath = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + "._tmp-" + uuid.uuid4().hex)
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(hpath) or not fs.rename(tmp, hpath):
        fs.delete(tmp, False)
        raise FileExistsError(path)


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
