"""Tests for running the corpus jobs from the CLI and chaining them through their output tables."""

import random

from linkloom import cli
from linkloom.llm import queries
from linkloom.llm.jobs import COMMANDS
from linkloom.llm.token_store import TokenStore
from linkloom.llm.tokenizing import resolve_tokenizer_path
from tests.llm import corpora


def run(spark, command):
    assert (
        cli.run_command(
            spark, cli.build_arg_parser(COMMANDS).parse_args(command.split())
        )
        == 0
    ), command


def test_chained_jobs_run_end_to_end(spark, out):
    # The documents and the chat turn are synthetic.
    rng = random.Random(8)
    first = corpora.generate_prose(rng, 20)
    second = corpora.generate_prose(rng, 20)
    texts = [
        first,
        first,
        f"{first} Again.",
        f"{second} {first}",
        corpora.generate_low_quality_text(rng),
    ]
    docs = corpora.create_documents_df(spark, list(enumerate(texts)))
    docs.write.parquet(f"{out}/docs")
    docs.selectExpr("doc_id", "int(doc_id < 4) AS quality").write.parquet(
        f"{out}/labels"
    )
    spark.sql("SELECT 1 conv_id, 0 turn, 'user' role, 'Hi' text").write.parquet(
        f"{out}/turns"
    )
    docs.selectExpr("doc_id AS query_id", "text").write.parquet(f"{out}/queries")
    script = f"""
        drop-low-quality {out}/docs {out}/labels {out}/good --reject-share 0.2
        drop-copies {out}/good {out}/distinct --index {out}/index
        drop-near-copies {out}/distinct {out}/apart
        drop-simhash-copies {out}/apart {out}/unlike --distance 2
        collapse-runs {out}/unlike {out}/collapsed --min-words 12
        cut-repeats {out}/collapsed {out}/cut
        search {out}/docs {out}/queries {out}/hits --k 1
        fingerprint {out}/cut {out}/fingerprints
        count-tokens {out}/cut {out}/counts {resolve_tokenizer_path(queries.SCORED_PIECES)}
        encode-bytes {out}/cut {out}/ids {resolve_tokenizer_path(queries.BYTE_RANKS)}
        store-tokens {out}/cut {out}/store {resolve_tokenizer_path(queries.WORD_TOKENIZER)} 2
        pack {out}/cut {out}/sequences {resolve_tokenizer_path(queries.WORD_TOKENIZER)} 1
        format-chats {out}/turns {out}/chats
    """
    for command in script.strip().splitlines():
        run(spark, command)
    deduplicated_df = spark.read.parquet(f"{out}/cut")
    assert corpora.check_columns_and_collect_texts(deduplicated_df) == {
        1: first,
        3: second,
    }
    tables = "fingerprints", "counts", "ids", "sequences", "chats", "hits"
    assert [spark.read.parquet(f"{out}/{name}").count() for name in tables] == [
        2,
        2,
        2,
        1,
        1,
        5,
    ]
    assert TokenStore(spark, f"{out}/store").documents().count() == 2


def test_cut_repeats_updates_specified_length_column(spark, out):
    rows = [(1, "a b c d", 7), (2, "a b c e f", 9)]
    spark.createDataFrame(rows, "doc_id long, text string, size int").write.parquet(
        f"{out}/docs"
    )
    run(spark, f"cut-repeats {out}/docs {out}/cut --window 3 --length-in size")
    assert sorted(spark.read.parquet(f"{out}/cut").collect()) == [
        (1, "a b c d", 7),
        (2, "e f", 3),
    ]


def test_pack_respects_document_and_attention_limits(spark, out):
    spark.range(6).selectExpr("id AS doc_id", "'a b c' AS text").write.parquet(
        f"{out}/docs"
    )
    tokenizer = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    for option, limit, lengths in ("documents", 2, [[4, 4]] * 3), (
        "attention",
        48,
        [[4] * 3] * 2,
    ):
        run(spark, f"pack {out}/docs {out}/{option} {tokenizer} 1 --{option} {limit}")
        assert [
            row.lengths for row in spark.read.parquet(f"{out}/{option}").collect()
        ] == lengths
