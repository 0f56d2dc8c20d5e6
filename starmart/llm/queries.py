"""The operators applied to the tables of a data folder: (spark, data folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, language_model, lines, near_duplicates, packing, passages, private_data, quality, shards, toxicity, vector_codes, vectors
from starmart.llm.storage import stored
from starmart.sources.feeds import join_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, "documents.parquet"))


def byte_bpe_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the rules keep it."""
    judged = quality.judge(quality.measure(documents(spark, data_dir)).drop("text"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "breaks_rule",
        "host_failure_rate",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 8 shards of nearly equal bytes."""
    docs = documents(spark, data_dir)
    keyed = shards.add_keys(docs).select("doc_id", "size", "text_key", "row_key", _crc("text").alias("text_crc32"))
    return shards.assign_shards(stored(keyed, "shard-keys")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once lines of earlier documents are dropped."""
    kept = lines.drop_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2,048 tokens."""
    pieces = packing.token_pieces(documents(spark, data_dir), byte_bpe_file())
    plan = packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return plan.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trips(documents(spark, data_dir), byte_bpe_file())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and which document of it stays."""
    return near_duplicates.group_near_duplicates(documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are cut."""
    cut = passages.cut_repeated_passages(documents(spark, data_dir))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda a, x: a + x["end"] - x["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate vectors of every vector, and how many it is linked to."""
    return vectors.group_near_vectors(spark.read.parquet(join_path(data_dir, "embeddings.parquet")))


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of 16 bytes for every vector, what it loses, and a digest of the codebooks."""
    codes, books = vector_codes.encode(spark.read.parquet(join_path(data_dir, "embeddings.parquet")))
    return vector_codes.add_label_error(codes).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = private_data.find_private_data(documents(spark, data_dir))
    return found.select(
        "doc_id",
        *(private_data.count_kind("base", kind).alias(f"n_{kind}") for kind in private_data.PATTERNS),
        F.sha2(private_data.as_text("base").cast("binary"), 256).alias("base_sha256"),
        private_data.as_text("found").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt without a quarter of the labels."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(join_path(data_dir, "labels.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = toxicity.fit(docs, labels.where(~held_out)).score(docs)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is to a model that learnt without a tenth of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    scored = language_model.score_texts(documents(spark, data_dir), ~held_out, byte_bpe_file())
    return scored.select(
        "doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def _crc(text: str) -> Column:
    return F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def _sha256(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)
