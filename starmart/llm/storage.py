"""Intermediate tables on the shared checkpoint folder.

A stored table cuts lineage, survives lost executors and is read column by column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.session import scratch_dir

#: Folders made and not removed since a chain of stages began.
_made: list[str] = []


def store(df: DataFrame, name: str, compression: str = "snappy") -> tuple[DataFrame, str]:
    """Write ``df`` as Parquet to a new shared folder; the table as read back, and its folder."""
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    _made.append(path)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path), path


def stored(df: DataFrame, name: str) -> DataFrame:
    """The table that ``store`` reads back."""
    return store(df, name)[0]


def discard(df: DataFrame, path: str) -> None:
    """Remove a folder that ``store`` made in this run and that no later plan reads."""
    jvm = df.sparkSession._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
    if path in _made:
        _made.remove(path)


def begin_chain() -> None:
    """Start a chain of stages; folders made before it are left alone by ``discard_unread``."""
    _made.clear()


def discard_unread(docs: DataFrame) -> None:
    """Remove the folders that ``store`` made since the chain began, but for those that ``docs`` reads.

    Once a stage's result is written and read again, what the stage kept for itself is of no more use.
    """
    read = {file.rsplit("/", 1)[0].rsplit("/", 1)[-1] for file in docs.inputFiles()}
    for path in [p for p in _made if p.rsplit("/", 1)[-1] not in read]:
        discard(docs, path)
