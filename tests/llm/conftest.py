"""Shared corpus and tokenizer fixtures."""

import pytest
from tokenizers import Tokenizer

from linkloom.llm.queries import WORD_TOKENIZER
from linkloom.llm.tokenizing import resolve_tokenizer_path
from linkloom.scratch import materialize
from tests.llm import corpora


@pytest.fixture(scope="session")
def rows():
    return corpora.make_edge_case_rows()


@pytest.fixture(scope="session")
def texts(rows):
    return corpora.deduplicate_by_id(rows)


@pytest.fixture(scope="package")
def docs(spark, rows):
    return materialize(corpora.create_documents_df(spark, rows).repartition(3))


@pytest.fixture(scope="package")
def no_docs(spark):
    return materialize(corpora.create_documents_df(spark, []))


@pytest.fixture(scope="session")
def word_ids():
    """Return a function that encodes a full text to token IDs using ``tokenizers`` directly."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
