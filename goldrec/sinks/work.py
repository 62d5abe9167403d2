"""Working folders for jobs that write before they answer.

Jobs that must write (external tables, incremental copies, streams, round
trips) and jobs that cut lineage use the folder the session names in
``spark.checkpoint.dir``, which on a cluster is shared storage every executor
can reach.  A local session that names none gets a fresh temporary folder; a
cluster session that names none is refused, because no other setting promises
storage that all executors share.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Folders written by :func:`saved` in this process: the only ones discard() removes.
_SAVED: set[str] = set()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set first if a local session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage that all executors share")
        current = tempfile.mkdtemp(prefix="goldrec-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str) -> tuple:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads; other errors are raised."""
    files, target = _file_system(spark, path)
    return files.exists(target)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the checkpoint folder as Parquet and read back.

    Cuts the plan like ``checkpoint()``, survives lost executors, and gives the
    optimizer the real size of what was written.
    """
    spark = df.sparkSession
    path = new_path(spark, name)
    df.write.parquet(path)
    _SAVED.add(path)
    out = spark.read.schema(df.schema).parquet(path)
    out._saved_path = path
    return out


def discard(df: DataFrame) -> None:
    """Remove the files of a table that :func:`saved` wrote in this process."""
    path = getattr(df, "_saved_path", None)
    if path in _SAVED:
        _SAVED.remove(path)
        files, target = _file_system(df.sparkSession, path)
        files.delete(target, True)


@contextmanager
def released(spark: SparkSession, out_dir: str) -> Iterator[str]:
    """A folder for all outputs of a job, which becomes ``out_dir`` once the block ends.

    Fails if ``out_dir`` exists.  The outputs are written beside it and renamed
    together, so a job that dies half way leaves nothing that looks complete,
    and a rerun starts afresh.  Readers skip what a killed job leaves behind,
    since its folder's name starts with an underscore.
    """
    files, target = _file_system(spark, out_dir.rstrip("/"))
    if files.exists(target):
        raise FileExistsError(out_dir)
    parent = target.getParent() or target
    staged = f"{parent}/_unfinished-{target.getName()}-{uuid.uuid4().hex[:12]}"
    _, made = _file_system(spark, staged)
    try:
        yield staged
        jvm = spark._jvm.org.apache.hadoop.fs
        # Unlike a plain file system rename, this one never moves a folder into an existing target.
        options = spark.sparkContext._gateway.new_array(jvm.Options.Rename, 0)
        context = jvm.FileContext.getFileContext(files.makeQualified(target).toUri(), spark._jsc.hadoopConfiguration())
        context.rename(files.makeQualified(made), files.makeQualified(target), options)
    except BaseException:
        files.delete(made, True)
        raise
