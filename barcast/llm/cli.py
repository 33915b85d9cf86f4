"""Apply a corpus operator to a Parquet table and write the result to another. See `COMMAND --help` for details."""

import argparse
import inspect
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barcast.llm.chat import format_conversations
from barcast.llm.decontamination import drop_contaminated, find_leaks
from barcast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from barcast.llm.html_extraction import extract_articles
from barcast.llm.mixing import Mix, apply_mix
from barcast.llm.packing import pack_documents
from barcast.llm.secret_scan import redact, find_secret_spans
from barcast.llm.sharding import build_balanced_tree, write_shards
from barcast.llm.simhash import drop_near_duplicates
from barcast.llm.tables import text_or_empty
from barcast.llm.toxicity import THRESHOLD, drop_toxic, learn_lexicon
from barcast.llm.vocabulary import Vocabulary
from barcast.session import build_session
from barcast.sources import files


def extract(pages: DataFrame) -> DataFrame:
    """Extract the article from each web page."""
    return extract_articles(pages)


def list_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(docs, keep)


def remove_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Drop exact duplicates, keeping one document per group."""
    return drop_exact_duplicates(docs, keep)


def deduplicate(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Drop exact and near duplicates, keeping one document per cluster."""
    return drop_near_duplicates(docs, shingle_words, max_distance)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Redact credentials in documents, replacing each with its secret type."""
    return docs.withColumn(
        "text", redact(text_or_empty("text"), find_secret_spans(text_or_empty("text")))
    )


def detoxify(docs: DataFrame, labels: str, threshold: float = THRESHOLD) -> DataFrame:
    """Learn a lexicon from the labelled documents and drop toxic documents from the whole corpus."""
    return drop_toxic(
        docs, learn_lexicon(docs, docs.sparkSession.read.parquet(labels)), threshold
    )


def decontaminate(
    docs: DataFrame, benchmark: str, answer_column: str = ""
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs,
        find_leaks(
            docs, docs.sparkSession.read.parquet(benchmark), answer_column=answer_column
        ),
    )


def format_chats(turns: DataFrame, tools: str = "") -> DataFrame:
    """Serialise each conversation as canonical JSON, with its tool calls linked and validated."""
    return format_conversations(
        turns, json.loads(Path(tools).read_text()) if tools else {}
    )


def mix(
    docs: DataFrame, weights: str, budget: float = 1.0, max_passes: int = Mix.max_passes
) -> DataFrame:
    """Downsample or upsample documents so that each source has its target share of the word count."""
    return apply_mix(
        docs, Mix(json.loads(Path(weights).read_text()), max_passes), budget
    )


def shard(
    docs: DataFrame,
    output: str,
    shards: int,
    regions: int = 2,
    racks_per_region: int = 2,
) -> None:
    """Write documents to one directory per shard, numbered in a deterministic shuffled order."""
    write_shards(docs, build_balanced_tree(shards, regions, racks_per_region), output)


def pack(
    docs: DataFrame, vocabulary: str = "", sequence_length: int = 2048
) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    return pack_documents(docs, Vocabulary.read(vocabulary or None), sequence_length)


_COMMANDS = (
    extract,
    list_copies,
    remove_copies,
    deduplicate,
    redact_secrets,
    detoxify,
    decontaminate,
    format_chats,
    mix,
    shard,
    pack,
)
_HELP = {
    "keep": "which id of a group stays: smallest or largest",
    "shingle_words": "words in a shingle",
    "max_distance": "the most bits in which two linked fingerprints differ",
    "labels": "Parquet table of doc_id and toxic",
    "threshold": "the score from which a document goes",
    "benchmark": "Parquet table of item_id and text",
    "answer_column": "the benchmark's column of answers, if it has one",
    "tools": "JSON file that maps each tool's name to the schema of its arguments",
    "weights": "JSON file that maps each source to its weight",
    "budget": "the size of the mix, as a share of all words",
    "max_passes": "how often a document may be repeated",
    "shards": "how many shards there are",
    "regions": "how many regions there are",
    "racks_per_region": "how many racks each region has",
    "vocabulary": "a .tiktoken, .json or .model file; by default the byte-level one in TOKENIZER_DIR",
    "sequence_length": "tokens in a sequence",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each subcommand's options from its function signature."""
    parser = argparse.ArgumentParser(prog="python -m barcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for handler in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--input", required=True, help="Parquet table to read")
        subparser.add_argument("--output", required=True, help="new folder to write to")
        for name, parameter in inspect.signature(handler).parameters.items():
            if name in _HELP:
                option_kwargs = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                flag = f"--{name.replace('_', '-')}"
                subparser.add_argument(
                    flag, type=parameter.annotation, help=_HELP[name], **option_kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to `sys.argv[1:]`."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"barcast {args.run.__name__}"
    )
    _, *options = inspect.signature(args.run).parameters
    try:
        if files.qualify_path(spark, args.input) == files.qualify_path(
            spark, args.output
        ):
            raise ValueError("the output would replace the input")
        if files.exists(spark, args.output):
            raise FileExistsError(f"{args.output} exists already")
        result = args.run(
            spark.read.parquet(args.input),
            **{name: getattr(args, name) for name in options},
        )
        if result is not None:
            result.write.parquet(args.output, "errorifexists")
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"{args.run.__name__}: {error}") from error
