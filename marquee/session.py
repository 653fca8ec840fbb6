"""Session helpers: where a job may write its intermediate tables.

Jobs that cut lineage or keep state write under the shared folder the cluster
names in ``spark.checkpoint.dir``. On a cluster that setting must be present.
Only in local mode, where every task runs in this process, a private temporary
folder is taken when nothing is configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). If neither is set and Spark runs in local mode, a new temporary
    folder is made and registered; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return _strip_scheme(sc.getCheckpointDir() or found)
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs need a shared folder for intermediate tables"
        )
    folder = tempfile.mkdtemp(prefix="marquee-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return _strip_scheme(sc.getCheckpointDir() or folder)


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint folder for one run of a job."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def ship_with_tasks(module_name: str) -> None:
    """Send the functions of ``module_name`` to Python workers by value.

    Functions run by ``mapInPandas`` are normally pickled by reference, which
    needs the package installed on every executor. Registering the module
    lets a job run from a plain checkout of the library as well.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its parent folders)."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``; empty when it does not exist."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this library made earlier in the same run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)
