"""End-to-end tests for the corpus CLI, with Parquet input and output. The addresses and toxic word are fictional."""

import os
from random import Random

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.building import multiset, make_df, collect_row_counts
from tests.llm.texts import documents, random_text
from wardlight.llm.cli import main
from wardlight.llm.queries import TOKENIZER_FILE


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes input tables, runs a command (`@name` is a table path) and reads the last path."""

    def run_command(command, **tables):
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / name))
        args = [
            str(tmp_path / arg[1:]) if arg.startswith("@") else arg
            for arg in command.split()
        ]
        main(args)
        return spark.read.parquet(args[-1])

    return run_command


def test_commands_chain_and_never_overwrite(spark, tmp_path, run):
    item = random_text(Random(0), 20)
    raw_df = documents(spark, [f"quoted: {item}", "write to pat@example.com", None])
    benchmark_df = documents(spark, [item]).toDF("item_id", "text")
    run(
        "drop-contaminated --input @raw --benchmark @benchmark --output @clean",
        raw=raw_df,
        benchmark=benchmark_df,
    )
    run("mask-personal-data --input @clean --output @masked")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("mask-personal-data --input @raw --output @masked")
    assert collect_row_counts(spark.read.parquet(str(tmp_path / "masked"))) == multiset(
        (1, "write to [EMAIL]"), (2, None)
    )


def test_judge_urls(spark, run):
    pages_df = make_df(
        spark,
        [(1, "h://ads.test/a"), (2, "h://news.test/a")],
        "page_id bigint, url string",
    )
    rules_df = make_df(
        spark, [("ads.test", "/", "block")], "host string, path string, verdict string"
    )
    verdicts_df = run(
        "judge-urls --input @pages --rules @rules --output @judged",
        pages=pages_df,
        rules=rules_df,
    )
    assert collect_row_counts(verdicts_df, "page_id", "rule", "verdict") == multiset(
        (1, "ads.test/", "block"), (2, None, "allow")
    )


def test_remove_repeats(spark, run):
    raw_df = documents(spark, ["a<the same passage>b", "c<the same passage>d"])
    trimmed_df = run(
        "remove-repeats --input @raw --min-bytes 12 --output @trimmed", raw=raw_df
    )
    assert {row.doc_id: row.kept for row in trimmed_df.collect()} == {
        0: b"ab",
        1: b"cd",
    }


def test_identify_languages(spark, run):
    rng, languages = Random(0), ("north", "east")
    examples_df = make_df(
        spark,
        [(random_text(rng, 200, lang), lang) for lang in languages],
        "text string, lang string",
    )
    raw_df = documents(
        spark, [*(random_text(rng, 9, lang) for lang in languages), "12"]
    )
    predictions_df = run(
        "identify-languages --input @raw --examples @known --output @named",
        raw=raw_df,
        known=examples_df,
    )
    assert collect_row_counts(predictions_df, "doc_id", "lang_pred") == multiset(
        (0, "north"), (1, "east"), (2, "und")
    )


def test_pack(spark, tmp_path, run):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    tokenizer.save(str(tmp_path / "tokenizer"))
    texts = ["one short text", "and another"]
    command = "pack --input @raw --tokenizer @tokenizer --capacity 32 --end-id 7 --output @packed"
    (sequence,) = run(command, raw=documents(spark, texts)).collect()
    encoded = [
        tokenizer.encode(texts[doc_id], add_special_tokens=False).ids
        for doc_id in sequence.doc_ids
    ]
    assert sorted(sequence.doc_ids) == [0, 1]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *encoded[0],
        7,
        *encoded[1],
        7,
    ]


def test_group_vectors(spark, run):
    raw_df = make_df(
        spark,
        [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [-1.0, 0.0])],
        "vec_id bigint, embedding array<float>",
    )
    groups_df = run(
        "group-vectors --input @raw --min-cosine 0.7 --output @groups", raw=raw_df
    )
    assert collect_row_counts(groups_df) == multiset(
        (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)
    )


def test_drop_near_duplicates(spark, run):
    duplicate_text, unique_text = (random_text(Random(seed), 80) for seed in (0, 1))
    raw_df = documents(spark, [duplicate_text, f" {duplicate_text}\n", unique_text])
    assert collect_row_counts(
        run("drop-near-duplicates --input @raw --output @distinct", raw=raw_df)
    ) == multiset((0, duplicate_text), (2, unique_text))


def test_shard(spark, run):
    raw_df = documents(spark, list("abcde"))
    sharded_df = run(
        "shard --input @raw --shards 2 --seed 3 --output @shards", raw=raw_df
    )
    assert collect_row_counts(sharded_df, "doc_id", "text") == collect_row_counts(
        raw_df
    )
    assert collect_row_counts(sharded_df, "shard", "slot") == multiset(
        (0, 0), (0, 1), (0, 2), (1, 0), (1, 1)
    )


def test_score_toxicity(spark, run):
    rng = Random(0)
    is_toxic = [i % 5 == 0 for i in range(200)]
    raw_df = documents(
        spark,
        [
            f"{random_text(rng, 15)} {'blorp' * toxic} {random_text(rng, 15)}"
            for toxic in is_toxic
        ],
    )
    labels_df = make_df(
        spark, list(enumerate(map(int, is_toxic[:150]))), "doc_id bigint, toxic int"
    )
    scored_df = run(
        "score-toxicity --input @raw --labels @labels --output @scored",
        raw=raw_df,
        labels=labels_df,
    )
    assert [
        row.score >= 0.5 for row in scored_df.orderBy("doc_id").collect()
    ] == is_toxic
