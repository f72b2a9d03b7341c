"""Queries that run the corpus operators on a data directory with production settings.

The directory contains `documents`, `labels`, `benchmark`, `pages` and `embeddings`, each stored as `NAME.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.corpus import text_bytes
from wardlight.llm.decontamination import find_overlaps
from wardlight.llm.embeddings import group_similar_vectors
from wardlight.llm.languages import fit_languages, identify_languages
from wardlight.llm.packing import pack_chunks
from wardlight.llm.personal_data import BASE_KINDS, find_pii
from wardlight.llm.repeats import remove_repeats
from wardlight.llm.sharding import write_shards
from wardlight.llm.simhash import group_near_duplicates
from wardlight.llm.tokens import tokenize_into_pieces
from wardlight.llm.toxicity import fit_toxicity, score_toxicity
from wardlight.llm.urls import judge_urls
from wardlight.plans.scratch import scratch_path

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
REPEAT_BYTES, REPEAT_WORDS = 400, 51
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
MIN_COSINE = 0.9
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2
SHARDS, RECORD_HEADER_BYTES = 24, 8


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet dataset from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in `fold`, based on the CRC-32 of `doc_id` as a string. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a string, with colons between fields and commas between spans."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0).cast("bigint"), lambda total, value: total + value
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Pages that match no rule are allowed."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate passage statistics for each document and a SHA-256 digest of its deduplicated text.

    `n_repeated_words` counts words in repeated passages of over 50 words, even those below the byte threshold for removal.
    """
    deduplicated = remove_repeats(
        _load_texts(spark, data_dir), REPEAT_BYTES, min_words=REPEAT_WORDS
    )
    return deduplicated.select(
        "doc_id",
        F.length(text_bytes()).cast("bigint").alias("n_bytes"),
        _array_sum(
            F.transform("spans", lambda span: span["end"] - span["start"])
        ).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        _array_sum(
            F.transform("word_spans", lambda span: span["end"] - span["start"])
        ).alias("n_repeated_words"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training for evaluation."""
    docs = load(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(1, 3).alias("held_out")
    )
    model = fit_languages(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, overlapping word count and spans as `item:start:end`."""
    with_overlaps = find_overlaps(
        _load_texts(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    return with_overlaps.select(
        "doc_id",
        (F.size("overlaps") > 0).alias("contaminated"),
        _array_sum(F.col("overlaps.words")).alias("n_overlap_words"),
        _format_spans(F.col("overlaps"), "item_id", "start", "end").alias("overlaps"),
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize `docs` and assign each chunk to a training sequence, replacing its token IDs with a checksum.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_into_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, END_ID)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and pack all documents, minimizing the number of training sequences on a best-effort basis."""
    return pack_documents(load(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest for the four base kinds."""
    with_pii = find_pii(_load_texts(spark, data_dir))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return with_pii.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(
            _format_spans(filter_spans(*BASE_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group and whether it is the group's representative."""
    return group_similar_vectors(load(spark, data_dir, "embeddings"), MIN_COSINE)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(
        load(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shuffled shards balanced by row count, and return a manifest of the written rows."""
    written = write_shards(
        load(spark, data_dir, "documents"), scratch_path(spark, "shards"), SHARDS
    )
    return written.select(
        "doc_id",
        (F.length(text_bytes()).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the labels are held out from training for evaluation."""
    docs = _load_texts(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = fit_toxicity(docs, load(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )
