"""The command line for corpus jobs: each reads Parquet documents and writes to a location of its own."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wagelens.errors import UnsafeLocationError, WagelensError
from wagelens.llm.decontamination import drop_contaminated
from wagelens.llm.line_dedup import dedup_lines
from wagelens.llm.lm_scoring import LanguageModel, LanguageModelSettings
from wagelens.llm.packing import assemble_sequences, pack_documents
from wagelens.llm.pii import replace_personal_data
from wagelens.llm.quality_rules import QualityRules, clean_lines
from wagelens.llm.simhash import drop_near_duplicates
from wagelens.llm.substring_dedup import dedup_substrings
from wagelens.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_field_tokens,
    count_section_tokens,
)
from wagelens.llm.token_files import write_token_files
from wagelens.session import get_spark_session
from wagelens.sources import folders
from wagelens.sources.scratch import short_lived
from wagelens.sources.tables import read_parquet

# A job returns the rows to write to ``output``, or nothing if it has stored its result in a format of its own.
Job = Callable[[DataFrame, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit status."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or get_spark_session(args.master)
    try:
        # Spark would refuse the location too, but only after the job's stored steps have run.
        if "output" in args and folders.exists(spark, args.output):
            raise UnsafeLocationError(
                f"{args.output} exists already; choose another place"
            )
        with short_lived(spark):
            rows = args.job(read_parquet(spark, args.documents, "documents"), args)
            if rows is not None:
                rows.write.parquet(args.output)
    except (WagelensError, AnalysisException, ValueError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """The parser for all jobs."""
    parser = ArgumentParser(
        prog="wagelens.llm",
        description="Prepare a text corpus for language-model training.",
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Job, *locations: str, **defaults: float) -> ArgumentParser:
        added = commands.add_parser(
            job.__name__[1:].replace("_", "-"),
            help=job.__doc__,
            description=job.__doc__,
        )
        added.set_defaults(job=job)
        for location in ("documents", *locations):
            added.add_argument(location)
        for name, value in defaults.items():
            added.add_argument(
                f"--{name.replace('_', '-')}",
                type=type(value),
                default=value,
                help=f"default: {value}",
            )
        return added

    command(
        _clean,
        "output",
        max_lost_share=QualityRules.max_lost_share,
        min_words=QualityRules.min_words,
    )
    command(_dedup_lines, "output", min_docs=10)
    command(_dedup_near, "output", shingle_words=3, max_distance=3)
    command(_dedup_substrings, "output", window=50)
    command(_decontaminate, "benchmark", "output")
    command(_replace_personal_data, "key_file", "output")
    command(
        _train,
        "model",
        states=LanguageModelSettings.n_states,
        iterations=LanguageModelSettings.iterations,
    )
    command(_score, "model", "output")
    counting = command(_count_tokens, "vocabulary", "output")
    counting.add_argument(
        "--fields",
        nargs="+",
        help="columns that together make the text; default: its lines",
    )
    counting.add_argument(
        "--rule",
        choices=ATTRIBUTION_RULES,
        default=ATTRIBUTION_RULES[0],
        help="where a token on a border goes",
    )
    for closing in (
        command(_pack, "vocabulary", "output", window=2048),
        command(_write_tokens, "vocabulary", "files"),
    ):
        closing.add_argument(
            "--end-id",
            type=int,
            required=True,
            help="the token id that closes a document",
        )
    return parser


def _clean(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove menus, boilerplate and junk lines, and drop the documents that lose too much."""
    return clean_lines(
        docs, QualityRules(max_lost_share=args.max_lost_share, min_words=args.min_words)
    ).filter("kept")


def _dedup_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove the lines that many documents share."""
    return dedup_lines(docs, args.min_docs)


def _dedup_near(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, args.shingle_words, args.max_distance)


def _dedup_substrings(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove long passages that a document with a smaller id has."""
    return dedup_substrings(docs, args.window)


def _decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop the documents that contain an item of a benchmark table."""
    return drop_contaminated(
        docs, read_parquet(docs.sparkSession, args.benchmark, "benchmark items")
    )


def _replace_personal_data(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace personal data by surrogates, under the secret key in a local file."""
    return replace_personal_data(docs, Path(args.key_file).read_bytes())


def _train(docs: DataFrame, args: Namespace) -> None:
    """Train a hidden Markov language model on all the documents and save it."""
    LanguageModel.fit(
        docs, LanguageModelSettings(n_states=args.states, iterations=args.iterations)
    ).save(args.model)


def _score(docs: DataFrame, args: Namespace) -> DataFrame:
    """Give each document's likelihood and perplexity under a saved language model."""
    return LanguageModel.load(docs.sparkSession, args.model).score(docs)


def _count_tokens(docs: DataFrame, args: Namespace) -> DataFrame:
    """Count the tokens of each line or field under a tokenizer file."""
    if args.fields:
        return count_field_tokens(docs, args.fields, args.vocabulary, rule=args.rule)
    return count_section_tokens(docs, args.vocabulary, rule=args.rule)


def _pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Pack the documents' tokens into training sequences, padded with the end id."""
    return assemble_sequences(
        pack_documents(docs, args.vocabulary, args.end_id, args.window),
        args.end_id,
        args.window,
    )


def _write_tokens(docs: DataFrame, args: Namespace) -> None:
    """Write the documents' token ids as Simple-8b files."""
    write_token_files(docs, args.files, args.vocabulary, args.end_id)
