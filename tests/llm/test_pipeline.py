"""Test the pipeline end to end with one injected case per stage. The insult and password are synthetic test data."""

import corpus_pipeline
from backshop.cli import build_parser
from backshop.llm import jobs
from tests.llm.corpus import documents, edited, prose
from tests.support import frame, collect_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [prose(120, seed) for seed in range(60)]
    benchmark_text = prose(30, 100)
    duplicate = prose(200, 101)
    injected_texts = [
        f"{duplicate} you worthless idiot",
        # The toxic original is filtered out first, so deduplication keeps its first copy.
        duplicate,
        edited(duplicate, 1, 0),
        clean_texts[0],
        f"{prose(50, 102)} {benchmark_text} {prose(50, 103)}",
        "log in with password=9f3b1c7e5a2d8046be today",
    ]
    tables = {
        "documents": documents(spark, clean_texts + injected_texts),
        "labels": frame(
            spark, [(doc_id, 0) for doc_id in range(30)], "doc_id bigint, toxic int"
        ),
        "benchmark": frame(spark, [(0, benchmark_text)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    actual = collect_rows(
        corpus_pipeline.run(spark, str(tmp_path)),
        "position",
        "doc_id",
        "text",
        "n_chars",
    )
    expected = [
        *enumerate(clean_texts),
        (61, duplicate),
        (65, "log in with password=[SECRET] today"),
    ]
    assert sorted(row[1:] for row in actual) == [
        (doc_id, text, len(text)) for doc_id, text in expected
    ]
    assert actual == sorted(actual) and [row[0] for row in actual[:48]] == list(
        range(48)
    )


def test_corpus_jobs_are_registered_as_cli_commands():
    options = build_parser(("llm",)).parse_args(
        ["near_duplicate_classes", "in", "--threshold", "0.9"]
    )
    assert (options.job, options.threshold) == (jobs.near_duplicate_classes, 0.9)
