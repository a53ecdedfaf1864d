"""Session helpers: the shared work folder and table loading.

Jobs that write intermediate tables (training state, ingested ratings, exported
matrices) place them under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is a shared file system that
outlives any single executor.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for this session."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        # The context appends a random subfolder; its parent is the configured folder.
        return root.rstrip("/").rsplit("/", 1)[0]
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set: training and ingest jobs need a shared "
            "folder for their intermediate tables"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the session a checkpoint folder if it has none.

    That is the folder in ``spark.checkpoint.dir``. Where the setting is missing, a
    local session gets a new temporary folder and a cluster a folder on its default
    file system, which has to be a shared one.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is not None:
        return
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and context.master.startswith("local") and not context.master.startswith("local-cluster"):
        root = tempfile.mkdtemp(prefix="run-")
    elif not root:
        root = context._jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(context._jsc.hadoopConfiguration()).toString()
        if root.startswith("file:"):
            raise ValueError("spark.checkpoint.dir is not set and the default file system is local to each machine")
        root = f"{root.rstrip('/')}/tmp/tessera-checkpoints"
    context.setCheckpointDir(root)


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tessera/{job}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system; a file system that can't be reached is an error."""
    files, target = _file_system(spark, path)
    return files.exists(target)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file next to a table; Spark's readers skip it if its name starts with ``_``."""
    files, target = _file_system(spark, path)
    out = files.create(target, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text of :func:`write_note`, or None if there is none."""
    files, target = _file_system(spark, path)
    if not files.exists(target):
        return None
    source = files.open(target)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def move_only_file(spark: SparkSession, folder: str, target: str) -> None:
    """Move the one part file that a job wrote to ``folder`` to ``target``, then remove ``folder``.

    ``folder`` must be one that the caller made itself.
    """
    files, source = _file_system(spark, folder)
    parts = [s.getPath() for s in files.listStatus(source) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise ValueError(f"{folder} holds {len(parts)} part files, not one")
    if not files.rename(parts[0], _file_system(spark, target)[1]):
        raise OSError(f"can't move {parts[0]} to {target}")
    files.delete(source, True)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


#: Rows that one task holds to find equal ones.
TASK_ROWS = 500_000


def task_count(table: DataFrame) -> int | None:
    """In how many partitions the rows of a stored ``table`` have to be dealt, so that a task's memory doesn't grow with the table.

    None for a table that is small enough for the number that Spark chooses.
    """
    spark = table.sparkSession
    tasks = math.ceil(table.count() / TASK_ROWS)
    return tasks if tasks > min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))) else None


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tessera`` importable in Python workers that run its Arrow functions.

    When the package's folder is not already on the workers' ``PYTHONPATH``, a zip of
    the package is added to the context once (``SparkContext.addPyFile``), the
    standard way to distribute Python code with a job.
    """
    import os
    import zipfile

    import tessera

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(tessera.__file__))
    parent = os.path.dirname(package_dir)
    on_path = [os.path.abspath(p) for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if parent not in on_path:
        archive = os.path.join(tempfile.mkdtemp(prefix="tessera-"), "tessera.zip")
        with zipfile.ZipFile(archive, "w") as zf:
            for root, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, parent))
        sc.addPyFile(archive)
    _SHIPPED.add(key)
