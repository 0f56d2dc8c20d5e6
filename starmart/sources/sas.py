"""Distributed ingest of SAS extracts (SAS7BDAT or XPORT) into a typed DataFrame.

The files are listed with Spark's ``binaryFile`` source, so each file is one
row and files are decoded in parallel on the executors by ``mapInPandas``.
Inside a task, ``pandas.read_sas`` decodes the file in chunks and every chunk
is conformed to the declared schema by column name (case-insensitive), so
the output has the same columns and types as the Parquet export of the feed.

``binaryFile`` holds a whole file in one value, which caps a file at 2 GB;
monthly extracts are split below that or exported to Parquet first.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, StringType, StructType

from starmart.sources.feeds import ARRIVALS_SCHEMA

# Rows decoded per pandas chunk: bounds a task's memory for a large file.
CHUNK_ROWS = 50_000


def _sas_format(path: str) -> str:
    return "xport" if path.lower().endswith((".xpt", ".xport")) else "sas7bdat"


def _conform(chunk: pd.DataFrame, schema: StructType) -> pd.DataFrame:
    chunk = chunk.reset_index(drop=True)
    by_lower = {str(c).lower(): c for c in chunk.columns}
    out = {}
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        col = chunk[src] if src is not None else pd.Series([None] * len(chunk), dtype="object")
        if isinstance(f.dataType, StringType):
            col = col.map(lambda v: v.decode("latin-1") if isinstance(v, bytes) else v)
            col = col.map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) or v == "" else str(v))
            out[f.name] = col.astype("object")
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            # SAS has no NaN: its missing values decode as NaN and become NULL.
            out[f.name] = pd.to_numeric(col, errors="coerce").astype("Float64")
        elif isinstance(f.dataType, (IntegerType, LongType)):
            out[f.name] = pd.to_numeric(col, errors="coerce").astype("Int64")
        else:
            out[f.name] = col
    return pd.DataFrame(out, index=range(len(chunk)))


def _decoder(schema: StructType, chunk_rows: int):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                reader = pd.read_sas(
                    io.BytesIO(bytes(content)), format=_sas_format(path), chunksize=chunk_rows, encoding="latin-1"
                )
                with reader:
                    for chunk in reader:
                        yield _conform(chunk, schema)

    return decode


def scan_sas(
    spark: SparkSession,
    path: str,
    schema: StructType = ARRIVALS_SCHEMA,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Decode SAS files under ``path`` (a folder or glob) on the executors.

    Files ending in ``.xpt`` are read as XPORT, others as SAS7BDAT. Missing
    columns come back NULL; blank text and SAS missing numbers become NULL.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(_decoder(schema, chunk_rows), schema)
