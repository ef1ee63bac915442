"""Files and folders in any store that Spark reads, by its own file system layer."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _open(path: str):
    spark = SparkSession.builder.getOrCreate()
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(path: str) -> bool:
    store, where = _open(path)
    return store.exists(where)


def is_file(path: str) -> bool:
    store, where = _open(path)
    return store.exists(where) and store.getFileStatus(where).isFile()


def names(path: str) -> list[str]:
    """Names of what the folder ``path`` holds; none if it doesn't exist."""
    store, where = _open(path)
    return sorted(x.getPath().getName() for x in store.listStatus(where)) if store.exists(where) else []


def publish(text: str, path: str) -> None:
    """Write ``text`` to the new file ``path`` in one step: readers see all of it or nothing.

    Raises FileExistsError when the file exists, also when another writer was just faster.
    """
    spark = SparkSession.builder.getOrCreate()
    store, where = _open(path)
    draft = where.suffix("." + uuid.uuid4().hex)
    out = store.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    files = spark._jvm.org.apache.hadoop.fs
    kind = getattr(files, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(kind, 1)
    options[0] = kind.NONE
    try:
        files.FileContext.getFileContext(store.getUri(), spark._jsc.hadoopConfiguration()).rename(draft, where, options)
    except Py4JJavaError as e:
        store.delete(draft, False)
        if e.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        raise FileExistsError(path) from e
