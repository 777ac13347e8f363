"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source table directory.
Cheap filters run first to reduce the amount of text that later stages shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.llm import language, packing, toxicity
from stayledger.llm.frames import materialize
from stayledger.llm.jaccard import JaccardJoin
from stayledger.llm.queries import (
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    checksummed_pieces,
    read_table,
)
from stayledger.llm.substring_dedup import remove_repeated_passages

# Minimum share of a document's words that must be in a language the model was trained on.
MIN_KNOWN_LANGUAGE_SHARE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table. Null and empty texts are kept."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return (
        toxicity.score(_wrap_input_rows(docs), model)
        .filter(F.col("toxicity") < TOXICITY_THRESHOLD)
        .select("row.*")
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is mostly in languages absent from the ``lang`` labels.

    Documents that mix known languages are kept regardless of their own ``lang``. If no row has a ``lang`` label,
    the result is empty.
    """
    known_languages = F.filter(
        "mixture", lambda part: part["language"] != language.UNDETERMINED
    )
    known_share = F.aggregate(
        known_languages, F.lit(0.0), lambda acc, part: acc + part["share"]
    )
    identified = language.identify(_wrap_input_rows(docs), language.train(docs))
    return identified.filter(known_share >= MIN_KNOWN_LANGUAGE_SHARE).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest doc_id. Rows with a null doc_id are all kept."""
    return (
        JaccardJoin(_wrap_input_rows(docs), words=5, threshold=0.8)
        .deduplicated()
        .select("row.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word passages that appear in an earlier document, and drop documents that lose all their words."""
    deduplicated = remove_repeated_passages(_wrap_input_rows(docs), window=13)
    updated_row = (
        F.col("row")
        .withField("text", F.col("kept_text"))
        .withField("n_chars", F.length("kept_text").cast("bigint"))
    )
    is_unchanged = F.col("n_removed") == 0
    retained_docs = deduplicated.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return retained_docs.select(
        F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions; ``packing.assemble_sequences`` concatenates them."""
    return packing.pack(checksummed_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared scratch directory before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in a struct, so operators can't read or overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
