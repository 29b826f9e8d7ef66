"""Where jobs keep their own outputs: models, rewritten files and stream state.

Everything lives under the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session), so any executor or a restarted driver can reach it.  Only a
local-mode session without that setting gets a fresh temporary folder.

Outputs are published as versions: each run writes a new folder
``<target>/v<UTC time>-<random>`` and never deletes earlier output; readers take the
newest version.  Retention of old versions is left to the storage's own policy.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"
COMMITTED = "_COMMITTED"


def work_root(spark: SparkSession) -> str:
    """The shared working folder of this session: ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint folder when one was set at run time.  A
    local-mode session with neither gets a new temporary folder as its checkpoint
    folder; on a cluster that case is an error, since a machine-local folder is not
    shared.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CONF_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CONF_KEY} to a shared folder for this cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabkit-"))
    return sc.getCheckpointDir().rstrip("/")


def job_path(spark: SparkSession, *parts: str) -> str:
    """A path under the working folder, e.g. ``job_path(spark, "models", "colic")``."""
    return "/".join([work_root(spark), "tabkit", *parts])


def new_version(target: str) -> str:
    """A new version folder under ``target``; names sort by creation time."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{target.rstrip('/')}/v{stamp}-{uuid.uuid4().hex[:8]}"


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A folder no earlier run has used, for one run's scratch output."""
    return new_version(job_path(spark, *parts))


def written(frame: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a new table in the shared folder, so that later
    steps neither compute them again nor depend on the executors that made them."""
    path = fresh_folder(frame.sparkSession, "work", name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, target: str) -> str | None:
    """The newest complete version folder under ``target`` (one holding a ``_SUCCESS``
    or ``_COMMITTED`` marker), or None when there is none."""
    hpath, fs = _hadoop_path(spark, target)
    if not fs.exists(hpath):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()),
        reverse=True,
    )
    for name in names:
        if not name.startswith("v"):
            continue
        folder = f"{target.rstrip('/')}/{name}"
        for marker in ("_SUCCESS", COMMITTED):
            mpath, _ = _hadoop_path(spark, f"{folder}/{marker}")
            if fs.exists(mpath):
                return folder
    return None


def complete_folders(spark: SparkSession, parent: str) -> list[str]:
    """Names of the folders directly under ``parent`` whose write has finished."""
    hpath, fs = _hadoop_path(spark, parent)
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return [n for n in names if fs.exists(_hadoop_path(spark, f"{parent}/{n}/_SUCCESS")[0])]


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Mark a version folder complete, once everything in it has been written."""
    hpath, fs = _hadoop_path(spark, f"{folder.rstrip('/')}/{COMMITTED}")
    fs.create(hpath, False).close()
