"""A training corpus from raw documents: filter, de-duplicate, mask, pack.

Each stage takes what the one before kept, stored as Parquet on the shared checkpoint
folder, so a lost executor costs a stage at most. All stages but the last return documents
with the columns they came with; the last returns the packed sequences with their tokens.

A stage's result must be written and read again before the next stage starts, as ``run``
does: every stage but the first removes the tables that earlier ones worked with.

    from corpus_pipeline import run
    run(spark, "/data/tables").write.parquet("/data/packed")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import lines, near_duplicates, packing, private_data, quality
from starmart.llm.queries import byte_bpe_file, documents
from starmart.llm.storage import begin_chain, discard_unread, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules and their host's verdict keep."""
    begin_chain()
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one holds."""
    discard_unread(docs)
    cut = lines.without_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    discard_unread(docs)
    return near_duplicates.keep_one_of_each(docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    discard_unread(docs)
    masked = private_data.mask_private_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of up to 2,048 tokens that hold all documents."""
    discard_unread(docs)
    return packing.pack_documents(docs, byte_bpe_file())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line de-duplication", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("personal data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; the packed sequences."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
