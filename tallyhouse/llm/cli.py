"""Corpus jobs on the command line. Each reads a Parquet folder and writes a new one."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyhouse.llm import (
    chat_template,
    decontamination,
    jaccard_join,
    line_dedup,
    mixing,
    perplexity,
    personal_data,
    pitman_yor,
    quality,
    token_counts,
    toxicity,
)
from tallyhouse.llm.line_runs import LineRuns
from tallyhouse.session import build_session
from tallyhouse.sources import files
from tallyhouse.sources.datasets import read_dataset

Options = argparse.Namespace


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job. An output that exists is refused before any work is done."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    spark = build_session(options.master)
    if files.exists(spark, options.output):
        parser.error(f"{options.output} exists already")
    options.job(read_dataset(spark, options.input), options).write.parquet(
        options.output
    )


def _quality(docs: DataFrame, _: Options) -> DataFrame:
    """Keep the documents that pass the thresholds of their language and source."""
    return quality.filter_by_quality(docs)


def _lines(docs: DataFrame, options: Options) -> DataFrame:
    """Remove the lines that many documents share."""
    if not options.runs:
        return line_dedup.remove_frequent_lines(docs, options.min_documents)
    runs = LineRuns(docs.sparkSession, options.runs, options.min_documents)
    return line_dedup.dedup_batch(
        runs, files.qualify_path(docs.sparkSession, options.input), docs
    )


def _near_duplicates(docs: DataFrame, options: Options) -> DataFrame:
    """Keep one document of each class of near copies."""
    return jaccard_join.dedup_by_similarity(docs, percent=options.percent)


def _decontaminate(docs: DataFrame, options: Options) -> DataFrame:
    """Drop the documents that quote too much of a benchmark."""
    items = read_dataset(docs.sparkSession, options.benchmark)
    return decontamination.without_contaminated(docs, items)


def _redact(docs: DataFrame, _: Options) -> DataFrame:
    """Replace personal data by a mark of its kind."""
    return personal_data.redact(docs)


def _mix(docs: DataFrame, options: Options) -> DataFrame:
    """Repeat or leave out documents until the sources meet their weights."""
    weights = {source: float(weight) for source, weight in options.weight}
    weigh = mixing.weights_by_name(weights, options.other_weight)
    return mixing.mix(
        docs, weigh, options.budget_share, options.max_epochs, options.seed
    )


def _toxicity(docs: DataFrame, options: Options) -> DataFrame:
    """Score every document's toxicity, learning from the labelled ones."""
    labels = read_dataset(docs.sparkSession, options.labels)
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))


def _perplexity(docs: DataFrame, options: Options) -> DataFrame:
    """Score every document under a language model of another corpus."""
    model = pitman_yor.train(read_dataset(docs.sparkSession, options.train))
    return perplexity.score_texts(docs, model)


def _tokens(docs: DataFrame, options: Options) -> DataFrame:
    """Count every document's tokens, encoding only the texts that the cache lacks."""
    return token_counts.count_tokens(docs, options.tokenizer, options.cache)


def _chats(rows: DataFrame, options: Options) -> DataFrame:
    """Render JSON chat records as training texts with a loss mask."""
    return chat_template.format_chats(
        chat_template.to_turn_records(rows) if options.turns else rows
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description=__doc__
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable) -> argparse.ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        sub.set_defaults(job=job)
        sub.add_argument("input", help="Parquet file or folder")
        sub.add_argument("output", help="Parquet folder to create")
        return sub

    for job in (_quality, _redact):
        command(job)
    lines = command(_lines)
    lines.add_argument("--min-documents", type=int, default=line_dedup.MIN_DOCUMENTS)
    lines.add_argument(
        "--runs", help="folder of earlier inputs' line counts, which this one joins"
    )
    command(_near_duplicates).add_argument(
        "--percent",
        type=int,
        default=jaccard_join.MIN_SIMILARITY_PERCENT,
        help="least Jaccard similarity",
    )
    command(_decontaminate).add_argument(
        "--benchmark", required=True, help="item_id and text"
    )

    mix = command(_mix)
    mix.add_argument(
        "--weight", nargs=2, action="append", required=True, metavar=("SOURCE", "N")
    )
    mix.add_argument(
        "--other-weight", type=float, default=0.0, help="of each source not named"
    )
    mix.add_argument(
        "--budget-share", type=float, default=1.0, help="words out per word in"
    )
    mix.add_argument("--max-epochs", type=float, default=mixing.MAX_EPOCHS)
    mix.add_argument("--seed", type=int, default=0)

    command(_toxicity).add_argument(
        "--labels", required=True, help="doc_id and toxic (0 or 1)"
    )
    command(_perplexity).add_argument(
        "--train", required=True, help="documents to learn from"
    )
    tokens = command(_tokens)
    tokens.add_argument(
        "--tokenizer", required=True, help="a local .json or .model file"
    )
    tokens.add_argument("--cache", required=True, help="folder of stored counts")
    command(_chats).add_argument(
        "--turns",
        action="store_true",
        help="the input has conv_id, turn, role and text instead",
    )
    return parser
