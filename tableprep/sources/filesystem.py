"""File operations that the DataFrame API does not provide.

They use the Hadoop FileSystem API, so they accept any path that Spark can read.
"""

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CONCURRENT_RENAMES = 32


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, with its scheme and without dot segments or a trailing slash."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _file_indexes(df: DataFrame) -> Iterator:
    """Yield the ``FileIndex`` of each file source in the analyzed plan of ``df``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves().iterator()
    while leaves.hasNext():
        leaf = leaves.next()
        relation = leaf.relation() if leaf.nodeName() == "LogicalRelation" else None
        if relation and relation.getClass().getSimpleName() == "HadoopFsRelation":
            yield relation.location()


def source_roots(df: DataFrame) -> Iterator[str]:
    """Yield the root paths of the file sources of ``df``, not the files under them."""
    for index in _file_indexes(df):
        yield from index.rootPaths().mkString("\0").split("\0")


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df`` without running a Spark job."""
    return sum(index.sizeInBytes() for index in _file_indexes(df))


def contains(spark: SparkSession, folder: str, path: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(
        qualify_path(spark, folder).rstrip("/") + "/"
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def names_in(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the entry names in a directory, or nothing if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if fs.exists(hadoop_path):
        for status in fs.listStatus(hadoop_path):
            yield status.getPath().getName()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, so readers never see a partial write."""
    fs, target = _resolve(spark, path)
    temp_path = target.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, target):
        raise OSError(f"could not create {path}")


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, old: str, new: str) -> None:
    fs, source = _resolve(spark, old)
    if not fs.rename(source, _resolve(spark, new)[1]):
        raise OSError(f"could not rename {old}")


def change_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Change the suffix of Spark's output files in ``folder`` to match their actual format.

    Renames run concurrently because each one is a copy on an object store.
    """
    fs, parent = _resolve(spark, folder)

    def rename_file(name: str) -> None:
        target = parent.suffix(f"/{name.removesuffix(old)}{new}")
        if not fs.rename(parent.suffix(f"/{name}"), target):
            raise OSError(f"could not rename {folder}/{name}")

    names = [name for name in names_in(spark, folder) if name.endswith(old)]
    with ThreadPoolExecutor(_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename_file, names))


@contextmanager
def own_folder(
    spark: SparkSession, parent: str, marker: str | None = None
) -> Iterator[str]:
    """Create a uniquely named temporary directory under ``parent`` and delete it on exit.

    If the block raises after creating the ``marker`` file in it, the directory is kept for
    recovery. This is the library's only explicit delete, and it can only remove the directory
    it just created.
    """
    folder = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    except BaseException:
        if not (marker and exists(spark, f"{folder}/{marker}")):
            fs.delete(hadoop_path, True)
        raise
    fs.delete(hadoop_path, True)
