"""End-to-end tests for the CLI commands, with Parquet input and output."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from gapline.llm.cli import main
from gapline.operators.reshape import create_small_dataframe
from tests.llm.corpora import generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string"


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a helper that runs a command on (rows, schema) tables and returns the sorted output rows, if any."""

    def run_command(command, *options, **tables):
        data_dir = tmp_path_factory.mktemp("command")
        for name, (rows, schema) in tables.items():
            create_small_dataframe(spark, rows, schema).coalesce(1).write.parquet(
                str(data_dir / name)
            )
        names = [*tables] if command.startswith("fit") else [*tables, "output"]
        main([command, *options, *(f"--{name}={data_dir / name}" for name in names)])
        return (
            sorted(spark.read.parquet(str(data_dir / "output")).collect())
            if "output" in names
            else None
        )

    return run_command


def test_extract_redact_and_encode_commands(run):
    assert run(
        "extract-text",
        input=([(1, "<nav>Home</nav><p>Hi")], "page_id long, html string"),
    ) == [(1, "Hi")]
    # The password is a dummy test value.
    assert run(
        "redact-secrets", input=([(1, "password=hunter22")], DOCUMENTS_SCHEMA)
    ) == [(1, "password=[REDACTED]")]
    assert run("encode", input=([(1, "a"), (2, None)], DOCUMENTS_SCHEMA)) == [
        (1, [64]),
        (2, []),
    ]


def test_removes_duplicates_and_benchmark_contamination(run):
    docs = [
        (1, generate_text(1, 60)),
        (2, generate_text(1, 60)),
        (3, generate_text(3, 60)),
    ]
    assert run("deduplicate", input=(docs, DOCUMENTS_SCHEMA)) == docs[::2]
    assert [
        row.kept_bytes for row in run("remove-repeats", input=(docs, DOCUMENTS_SCHEMA))
    ] == [b"", b"", docs[2][1].encode()]
    assert (
        run(
            "decontaminate",
            input=(docs, DOCUMENTS_SCHEMA),
            benchmark=(docs[:1], "item_id long, text string"),
        )
        == docs[2:]
    )


def test_remove_seen_passages_collocations_and_prefix_trie_commands(run):
    docs = [(1, generate_text(1, 60)), (2, f"{generate_text(1, 60)} new")]
    assert [
        row.kept_text
        for row in run("remove-seen-passages", input=(docs, DOCUMENTS_SCHEMA))
    ] == [docs[0][1], "new"]
    (phrase,) = run(
        "collocations", input=([("en", "Ice cream. " * 10)], "lang string, text string")
    )
    assert phrase == ("en", 1, "ice cream", 10, 10, 10, 20, 1_000_000)
    # The chat turns are synthetic test data.
    turns = [
        (n, 0, "user", "hi there") for n in (1, 2)
    ], "conv_id long, turn int, role string, text string"
    assert [
        (node.depth, node.saved_tokens) for node in run("prefix-trie", input=turns)
    ] == [(0, 2), (1, 2)]


def test_shard_and_search_commands(run):
    assert (
        len(
            {
                row.shard
                for row in run(
                    "shard",
                    "--max-bytes=3",
                    input=([(1, "abc"), (2, "def")], DOCUMENTS_SCHEMA),
                )
            }
        )
        == 2
    )
    vectors = [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (3, [0.0, 1.0])]
    schema = "vec_id long, embedding array<double>"
    assert run(
        "search",
        "--neighbours=1",
        input=(vectors, schema),
        queries=(vectors[:1], schema),
    ) == [(1, 1, 2, 2.0)]


@pytest.mark.parametrize(("kind", "score"), [("quality", 1), ("toxicity", 1 / 3)])
def test_score_command_uses_model_saved_by_fit_command(run, tmp_path, kind, score):
    labels = [(1, 1, 0)], "doc_id long, quality int, toxic int"
    run(
        f"fit-{kind}",
        f"--model={tmp_path}",
        input=([(1, "fine")], DOCUMENTS_SCHEMA),
        labels=labels,
    )
    (scored,) = run(
        f"score-{kind}", f"--model={tmp_path}", input=([(2, "other")], DOCUMENTS_SCHEMA)
    )
    assert scored.score == pytest.approx(score)


def test_existing_table_is_not_overwritten(spark, tmp_path):
    create_small_dataframe(
        spark, [(1, "<p>Hi")], "page_id long, html string"
    ).write.parquet(str(tmp_path / "pages"))
    with pytest.raises(AnalysisException, match="already exists"):
        main(
            ["extract-text", f"--input={tmp_path}/pages", f"--output={tmp_path}/pages"]
        )
