"""Tests for the corpus job CLI. All texts, addresses and conversations are synthetic."""

import os
from itertools import count

import pytest

from tallyhouse.llm import cli
from tests.building import collect_sorted_rows
from tests.llm.building import generate_text, write_corpus


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs a CLI job on an input path and returns the output path."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    output_paths = (str(tmp_path / f"output{i}") for i in count())

    def run_job(job: str, input_path: str, *options: object) -> str:
        output_path = next(output_paths)
        cli.main([job, input_path, output_path, *map(str, options)])
        return output_path

    return run_job


def write_documents(corpus_dir, texts, **tables) -> str:
    docs = [
        {"doc_id": doc_id, "text": text, "source": "web"}
        for doc_id, text in enumerate(texts)
    ]
    return write_corpus(corpus_dir, tables | {"documents": docs}) + "/documents.parquet"


def test_cleaning_and_mixing_jobs_chain_end_to_end(spark, run, tmp_path):
    clean_text = generate_text("clean", 100)
    letter_text = generate_text("letter", 100)
    item_text = generate_text("item", 20)
    texts = [
        clean_text,
        f"{letter_text} ada@example.org",
        "short",
        f"{clean_text} more",
        f"{generate_text(0, 99)} {item_text}",
    ]
    path = write_documents(
        tmp_path, texts, benchmark=[{"item_id": 1, "text": item_text}]
    )
    path = run("near-duplicates", run("quality", path))
    path = run("decontaminate", path, "--benchmark", tmp_path / "benchmark.parquet")
    path = run("mix", run("redact", path), "--weight", "web", 1, "--budget-share", 2)
    expected = [(0, clean_text)] * 2 + [(1, f"{letter_text} [EMAIL]")] * 2
    assert collect_sorted_rows(spark.read.parquet(path), "doc_id", "text") == expected


def test_lines_job_is_incremental_and_idempotent(spark, run, tmp_path):
    first_path, second_path = (
        write_documents(tmp_path / name, [f"{name}\nfooter"])
        for name in ("first", "second")
    )
    options = "--runs", tmp_path / "runs", "--min-documents", 2
    output_paths = [
        run("lines", path, *options) for path in (first_path, first_path, second_path)
    ]
    texts = [spark.read.parquet(path).first().text for path in output_paths]
    assert texts == ["first\nfooter", "first\nfooter", "second"]


def test_scoring_jobs_write_one_row_per_document(spark, run, tmp_path):
    docs_path = write_documents(tmp_path, ["a b", None])
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens_path = run(
        "tokens",
        docs_path,
        "--tokenizer",
        tokenizer_path,
        "--cache",
        tmp_path / "cache",
    )
    assert collect_sorted_rows(
        spark.read.parquet(tokens_path), "doc_id", "n_tokens"
    ) == [(0, 2), (1, 0)]
    scores_path = run("perplexity", docs_path, "--train", docs_path)
    assert collect_sorted_rows(
        spark.read.parquet(scores_path), "doc_id", "n_known"
    ) == [(0, 3), (1, 1)]
    scores_path = run("toxicity", docs_path, "--labels", tmp_path / "labels.parquet")
    assert collect_sorted_rows(spark.read.parquet(scores_path), "doc_id", "score") == [
        (0, 0.5),
        (1, 0.5),
    ]


def test_chats_job_formats_turns_table(spark, run, tmp_path):
    turns_path = str(tmp_path / "turns")
    spark.sql(
        "SELECT 1 AS conv_id, 0 AS turn, 'user' AS role, 'hi' AS text"
    ).write.parquet(turns_path)
    [chat] = spark.read.parquet(run("chats", turns_path, "--turns")).collect()
    assert chat.text == "<turn user>hi</turn>\n"


def test_existing_output_is_not_overwritten(spark, run, tmp_path):
    docs_path = write_documents(tmp_path, ["short"])
    with pytest.raises(SystemExit):
        cli.main(["quality", docs_path, docs_path])
    assert spark.read.parquet(docs_path).count() == 1
