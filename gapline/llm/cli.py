"""Clean, score, encode and shard text corpora on Spark. Tables are Parquet, and no command overwrites one."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from gapline.llm.collocations import mine_collocations
from gapline.llm.conversations import prefix_trie, build_turn_paths
from gapline.llm.decontamination import drop_contaminated
from gapline.llm.html_text import extract_main_text
from gapline.llm.model_files import (
    load_quality,
    load_toxicity,
    save_quality,
    save_toxicity,
)
from gapline.llm.near_duplicates import drop_near_duplicates
from gapline.llm.neighbours import CodeIndex
from gapline.llm.quality import fit_quality
from gapline.llm.repeats import remove_repeats
from gapline.llm.secret_scan import SecretScanner
from gapline.llm.sharding import DEFAULT_SHARD_BYTES, write_shards
from gapline.llm.substrings import remove_repeated_windows
from gapline.llm.tokenizer import BytePairTokenizer
from gapline.llm.toxicity import fit_toxicity
from gapline.session import build_session

_ARGUMENTS = {
    "--input": {
        "required": True,
        "help": "table to work on; documents have doc_id and text",
    },
    "--output": {"required": True, "help": "new folder for the result"},
    "--labels": {
        "required": True,
        "help": "table of doc_id and the 0/1 column quality or toxic",
    },
    "--model": {"required": True, "help": "folder of the saved classifier"},
    "--benchmark": {"required": True, "help": "table of item_id and text"},
    "--queries": {"required": True, "help": "table of vec_id and embedding"},
    "--neighbours": {
        "type": int,
        "default": 20,
        "help": "how many to find per query (default: %(default)s)",
    },
    "--ranks": {
        "help": "a .tiktoken rank file; by default the one in the folder TOKENIZER_DIR"
    },
    "--max-bytes": {
        "type": int,
        "default": DEFAULT_SHARD_BYTES,
        "help": "text per shard (default: %(default)s)",
    },
}


def _extract_text(pages: DataFrame, args: Namespace) -> DataFrame:
    """Replace the html column with each page's extracted main text."""
    return extract_main_text(pages).drop("html")


def _fit_quality(docs: DataFrame, args: Namespace) -> None:
    """Train the quality classifier on labelled documents and save it."""
    save_quality(
        docs.sparkSession,
        fit_quality(docs, docs.sparkSession.read.parquet(args.labels)),
        args.model,
    )


def _score_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Score documents with a saved quality classifier and add per-passage attention weights."""
    return load_quality(docs.sparkSession, args.model).score(docs)


def _fit_toxicity(docs: DataFrame, args: Namespace) -> None:
    """Train the toxicity classifier on labelled documents and save it."""
    save_toxicity(
        docs.sparkSession,
        fit_toxicity(docs, docs.sparkSession.read.parquet(args.labels)),
        args.model,
    )


def _score_toxicity(docs: DataFrame, args: Namespace) -> DataFrame:
    """Score documents with a saved toxicity classifier."""
    return load_toxicity(docs.sparkSession, args.model).score(docs)


def _deduplicate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def _remove_repeated_spans(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each document's duplicate spans and the bytes left after removing them."""
    return remove_repeats(docs)


def _deduplicate_passages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add the passages already seen in an earlier document and the text left after removing them."""
    return remove_repeated_windows(docs)


def _mine_collocations(docs: DataFrame, args: Namespace) -> DataFrame:
    """Rank phrases by collocation score for each language in the lang column."""
    return mine_collocations(docs)


def _build_prefix_trie(turns: DataFrame, args: Namespace) -> DataFrame:
    """List the shared conversation prefixes in a table of conv_id, turn, role and text."""
    return prefix_trie(build_turn_paths(turns))


def _decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, docs.sparkSession.read.parquet(args.benchmark))


def _redact_secrets(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace credentials in each document with a redaction marker."""
    return SecretScanner.calibrate(docs).redact(docs)


def _encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace the text column with token ids."""
    return BytePairTokenizer.from_file(args.ranks).encode(docs).drop("text")


def _shard(docs: DataFrame, args: Namespace) -> None:
    """Write the documents as shards of bounded size."""
    write_shards(docs, args.output, args.max_bytes)


def _search(embeddings: DataFrame, args: Namespace) -> DataFrame:
    """Find the embeddings with the largest inner product with each query."""
    return CodeIndex.build(embeddings).search(
        embeddings.sparkSession.read.parquet(args.queries), args.neighbours
    )


_COMMANDS = {
    "extract-text": (_extract_text, ["--output"]),
    "fit-quality": (_fit_quality, ["--labels", "--model"]),
    "score-quality": (_score_quality, ["--model", "--output"]),
    "fit-toxicity": (_fit_toxicity, ["--labels", "--model"]),
    "score-toxicity": (_score_toxicity, ["--model", "--output"]),
    "deduplicate": (_deduplicate, ["--output"]),
    "remove-repeats": (_remove_repeated_spans, ["--output"]),
    "remove-seen-passages": (_deduplicate_passages, ["--output"]),
    "collocations": (_mine_collocations, ["--output"]),
    "prefix-trie": (_build_prefix_trie, ["--output"]),
    "decontaminate": (_decontaminate, ["--benchmark", "--output"]),
    "redact-secrets": (_redact_secrets, ["--output"]),
    "encode": (_encode, ["--ranks", "--output"]),
    "shard": (_shard, ["--max-bytes", "--output"]),
    "search": (_search, ["--queries", "--neighbours", "--output"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = ArgumentParser(prog="python -m gapline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in ("--input", *options):
            subparser.add_argument(option, **_ARGUMENTS[option])
    args = parser.parse_args(argv)
    result = args.job(build_session().read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)
