"""CLI with one command per corpus operator. Each reads Parquet from `--input` and writes a new dataset to `--output`."""

import argparse
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlight.llm import (
    decontamination,
    embeddings,
    languages,
    personal_data,
    repeats,
    simhash,
    toxicity,
    urls,
)
from wardlight.llm.packing import assemble_sequences, pack_chunks
from wardlight.llm.queries import (
    END_ID,
    MAX_BIT_DISTANCE,
    MIN_COSINE,
    REPEAT_BYTES,
    SEQUENCE_TOKENS,
    SHINGLE_WORDS,
)
from wardlight.llm.sharding import write_shards
from wardlight.llm.tokens import tokenize_into_pieces
from wardlight.plans.scratch import scratch_scope
from wardlight.session import build_session

_OPTIONS = {
    "--input": {"required": True, "help": "the Parquet dataset to work on"},
    "--output": {"required": True, "help": "a folder that does not exist yet"},
    "--rules": {"required": True, "help": "Parquet with host, path and verdict"},
    "--examples": {"required": True, "help": "Parquet with text and lang"},
    "--benchmark": {"required": True, "help": "Parquet with item_id and text"},
    "--labels": {
        "required": True,
        "help": "Parquet with doc_id and toxic, for some of the input",
    },
    "--tokenizer": {"required": True, "help": "a JSON file of the tokenizers library"},
    "--shards": {"required": True, "type": int, "help": "how many shards to write"},
    "--seed": {"type": int, "default": 0, "help": "chooses the order"},
    "--min-bytes": {
        "type": int,
        "default": REPEAT_BYTES,
        "help": "the shortest passage that counts as a repeat",
    },
    "--capacity": {
        "type": int,
        "default": SEQUENCE_TOKENS,
        "help": "the most tokens in a sequence",
    },
    "--end-id": {
        "type": int,
        "default": END_ID,
        "help": "the token that closes a document",
    },
    "--min-cosine": {
        "type": float,
        "default": MIN_COSINE,
        "help": "the similarity at which vectors link",
    },
    "--shingle-words": {
        "type": int,
        "default": SHINGLE_WORDS,
        "help": "the words in a shingle",
    },
    "--max-distance": {
        "type": int,
        "default": MAX_BIT_DISTANCE,
        "help": "the most differing bits that still link",
    },
}


def _read_parquet(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.parquet(path)


def judge_urls(pages: DataFrame, given: Namespace) -> None:
    """Annotate each page with its matching URL rule and verdict."""
    urls.judge_urls(pages, _read_parquet(pages, given.rules)).write.parquet(
        given.output
    )


def remove_repeats(docs: DataFrame, given: Namespace) -> None:
    """Annotate each document with the spans duplicated in the corpus and the bytes left after removing them."""
    repeats.remove_repeats(docs, given.min_bytes).write.parquet(given.output)


def identify_languages(docs: DataFrame, given: Namespace) -> None:
    """Train a classifier on labelled examples and identify each document's language."""
    model = languages.fit_languages(_read_parquet(docs, given.examples))
    languages.identify_languages(docs, model).write.parquet(given.output)


def drop_contaminated(docs: DataFrame, given: Namespace) -> None:
    """Drop documents that contain benchmark text."""
    decontamination.drop_contaminated(
        docs, _read_parquet(docs, given.benchmark)
    ).write.parquet(given.output)


def pack(docs: DataFrame, given: Namespace) -> None:
    """Tokenize the documents and write them as packed training sequences."""
    chunks_df = tokenize_into_pieces(
        docs, given.tokenizer, given.capacity, given.end_id
    )
    assemble_sequences(pack_chunks(chunks_df, given.capacity)).write.parquet(
        given.output
    )


def mask_personal_data(docs: DataFrame, given: Namespace) -> None:
    """Replace personal data (PII) with placeholders."""
    personal_data.mask_personal_data(docs).write.parquet(given.output)


def group_vectors(vectors: DataFrame, given: Namespace) -> None:
    """Cluster near-duplicate embeddings and select one representative per cluster."""
    embeddings.group_similar_vectors(vectors, given.min_cosine).write.parquet(
        given.output
    )


def drop_near_duplicates(docs: DataFrame, given: Namespace) -> None:
    """Keep one document from each cluster of exact and near duplicates."""
    simhash.drop_near_duplicates(
        docs, given.shingle_words, given.max_distance
    ).write.parquet(given.output)


def shard(docs: DataFrame, given: Namespace) -> None:
    """Write the documents in a random order into equal shards."""
    write_shards(docs, given.output, given.shards, given.seed)


def score_toxicity(docs: DataFrame, given: Namespace) -> None:
    """Train on the labelled documents, then annotate each document with a toxicity score and toxic spans."""
    model = toxicity.fit_toxicity(docs, _read_parquet(docs, given.labels))
    toxicity.score_toxicity(docs, model).write.parquet(given.output)


_COMMANDS = {
    judge_urls: ["--rules"],
    remove_repeats: ["--min-bytes"],
    identify_languages: ["--examples"],
    drop_contaminated: ["--benchmark"],
    pack: ["--tokenizer", "--capacity", "--end-id"],
    mask_personal_data: [],
    group_vectors: ["--min-cosine"],
    drop_near_duplicates: ["--shingle-words", "--max-distance"],
    shard: ["--shards", "--seed"],
    score_toxicity: ["--labels"],
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlight.llm", description="Training-data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in ["--input", "--output", *options]:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and clean up its scratch tables."""
    args = _build_parser().parse_args(argv)
    with scratch_scope():
        args.command(build_session().read.parquet(args.input), args)
