"""Full-table queries that run the operators with production parameters and summarise each row for audits and comparisons.

Each query takes a Spark session and the directory containing the ``documents``, ``labels`` and ``embeddings`` Parquet tables.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.llm import bpe, language, packing, toxicity
from stayledger.llm.embedding_dedup import link_near_duplicates
from stayledger.llm.frames import with_struct_fields
from stayledger.llm.jaccard import JaccardJoin
from stayledger.llm.substring_dedup import remove_repeated_passages
from stayledger.llm.suffix_dedup import remove_repeated_bytes

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS, END_OF_DOCUMENT = 1024, 2
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def checksummed_pieces(documents: DataFrame) -> DataFrame:
    pieces = packing.tokenize_and_chunk(
        documents, vocabulary_file(TOKENIZER_FILE), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.read(vocabulary_file(RANK_FILE))
    encoded_df = with_struct_fields(
        read_table(spark, source_dir, "documents"),
        bpe.encode_and_decode("text", vocabulary),
    )
    summary_columns = alias_columns(
        n_tokens=F.size("ids").cast("bigint"),
        ids_sha256=F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256),
        decoded_sha256=F.sha2("decoded", 256),
    )
    return encoded_df.select("doc_id", *summary_columns)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents and return word counts and a digest of the remaining words."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, source_dir, "documents"), window=13
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out a third of the labels from training."""
    documents = read_table(spark, source_dir, "documents")
    is_holdout = _assign_fold(3) == 1
    model = toxicity.train(
        documents, read_table(spark, source_dir, "labels").filter(~is_holdout)
    )
    prediction_columns = alias_columns(
        held_out=is_holdout,
        score="toxicity",
        predicted=(F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int"),
    )
    return toxicity.score(documents, model).select(
        "doc_id", *prediction_columns, "offending"
    )


def language_mixtures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's primary language, its share and the full mixture, holding out a quarter from training."""
    documents = read_table(spark, source_dir, "documents")
    is_holdout = _assign_fold(4) == 2
    predictions_df = language.identify(
        documents, language.train(documents.filter(~is_holdout))
    )
    prediction_columns = alias_columns(
        held_out=is_holdout, lang_pred="language", score="language_share"
    )
    return predictions_df.select("doc_id", *prediction_columns, "mixture")


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and a checksum of its token ids."""
    return packing.pack(
        checksummed_pieces(read_table(spark, source_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return counts and a digest of the remaining bytes."""
    deduplicated_df = remove_repeated_bytes(
        read_table(spark, source_dir, "documents"), length=50
    )
    summary_columns = alias_columns(
        n_spans=F.size("removed").cast("bigint"), kept_sha256=F.sha2("kept_bytes", 256)
    )
    return deduplicated_df.select("doc_id", "n_bytes", "n_removed", *summary_columns)


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each vector's same-label links at a cosine threshold of 0.98 and flag the first vector of each component."""
    linked_df = link_near_duplicates(read_table(spark, source_dir, "embeddings"))
    return linked_df.select(
        "vec_id",
        "n_links",
        "component_id",
        (F.col("vec_id") == F.col("component_id")).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's connected component, using a Jaccard threshold of 0.8 over five-word shingles."""
    jaccard_join = JaccardJoin(
        read_table(spark, source_dir, "documents"), words=5, threshold=0.8
    )
    return jaccard_join.classes().select("doc_id", "n_shingles", "component_id")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
