"""Small text files and folder listings through the file system that Spark itself uses."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(context._jsc.hadoopConfiguration()), place


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, sorted; none if it does not exist."""
    fs, place = _at(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(place)) if fs.exists(place) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, place = _at(spark, path)
    stream = fs.open(place)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file that is there as a whole or not at all; an existing one is an error."""
    fs, place = _at(spark, path)
    _, draft = _at(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(place) or not fs.rename(draft, place):
        raise FileExistsError(path)


def put_in_place(spark: SparkSession, draft: str, folder: str) -> bool:
    """Move a complete folder to where readers look; False, moving nothing, if one is there."""
    fs, place = _at(spark, folder)
    if fs.exists(place):
        return False
    fs.mkdirs(place.getParent())
    return fs.rename(_at(spark, draft)[1], place)
