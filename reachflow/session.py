"""Session settings and shared storage locations.

All time windows in this package are UTC.  Operators never read the wall
clock; they take the run date as an argument.  Stores written by jobs
(snapshots, ledgers, attempt logs, stream progress) live under the shared
folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the only clock the jobs know."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` from the session, then the context's
    checkpoint directory.  Raises when neither is set: a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job stores"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_store(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one job's store."""
    return f"{shared_root(spark)}/reachflow/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, folder: str, only_empty: bool = False) -> list[str]:
    """Names of the plain files, or of those without a byte, directly inside a folder (metadata only)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile() and not (only_empty and s.getLen())]


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly inside a folder (metadata only)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file written by this job (used to give exports fixed names)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s = jvm.org.apache.hadoop.fs.Path(src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs = s.getFileSystem(conf)
    if not fs.mkdirs(d.getParent()) and not fs.exists(d.getParent()):
        raise IOError(f"cannot create {dst}")
    if not fs.rename(s, d):
        raise IOError(f"cannot rename {src} to {dst}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Clusters install the package on every node (or pass it with
    ``--py-files``).  When the shared folder is on the local file system, as
    in local mode, this zips the package once per application into it and
    ships it with ``addPyFile``; otherwise it leaves shipping to the cluster.
    """
    import importlib.util
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    spec = importlib.util.find_spec("reachflow")
    pkg_dir = os.path.dirname(spec.origin)
    root = shared_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local:
        _SHIPPED.add(sc.applicationId)
        return
    folder = os.path.join(local, "reachflow", f"pyfiles-{uuid.uuid4().hex[:12]}")
    os.makedirs(folder, exist_ok=True)
    archive = os.path.join(folder, "reachflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


#: Bytes of rows that a Python worker gets at a time; Spark's own bound is 64 MB.
BATCH_BYTES = 2 * 2**20


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in small parts, whatever the length of a text.

    A part is held several times over, in the executor and in the worker, and
    both keep the memory for later steps.  The bound therefore stays for the
    session.  A session that has a bound of its own keeps it.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, BATCH_BYTES)


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where a plan reads the same input more than once (numbering,
    quantiles, ordered positions), so the input is not recomputed per read
    and survives the loss of an executor.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Characters Spark percent-encodes in partition folder names: control
# characters, DEL and the following punctuation.
PATH_ESCAPED = set('"#%\'*/:=?\\{[]^') | {chr(c) for c in range(0x01, 0x20)} | {chr(0x7F)}


def escape_partition_value(text: str) -> str:
    """A partition value as Spark writes it in a folder name (``%XX`` escapes)."""
    return "".join(f"%{ord(ch):02X}" if ch in PATH_ESCAPED else ch for ch in text)


def partition_folder(store: str, parts: list[tuple[str, object]]) -> str:
    """The folder of one partition of a partitioned dataset.

    Reading that folder directly (with ``basePath`` set to the store) lists
    only its files, instead of every file of the dataset.  Values are
    escaped as Spark escapes them when it writes partition folders.
    """
    path = store.rstrip("/")
    for name, value in parts:
        text = value.isoformat() if hasattr(value, "isoformat") else str(value)
        path += f"/{name}={escape_partition_value(text)}"
    return path
