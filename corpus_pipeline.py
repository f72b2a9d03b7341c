"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous stage's output.

Every stage except the last preserves its input columns, and all stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.corpus import settle
from wardlight.llm.decontamination import drop_contaminated
from wardlight.llm.languages import fit_languages, filter_by_language_score
from wardlight.llm.personal_data import mask_personal_data
from wardlight.llm.queries import MAX_BIT_DISTANCE, SHINGLE_WORDS, load, pack_documents
from wardlight.llm.simhash import drop_near_duplicates


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents, then drop texts with no letters or no recognized language."""
    return filter_by_language_score(docs, fit_languages(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, near-duplicates and repeated rows, keeping the lowest document id in each group."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the `benchmark` table in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask_personal_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present. All rows are kept, and null text stays null."""
    masked_df = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence. Null text is treated as empty."""
    return pack_documents(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_details),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
