"""Fixtures for tokenizer vocabularies and for forcing the large-data code paths on small corpora."""

import os

import pytest

from tickloom.llm.bpe import TOKENIZER_DIR_ENV_VAR
from tickloom.llm.census import BUCKET_RECORDS_CONF_KEY
from tickloom.session import apply_default_conf


@pytest.fixture
def small_buckets(spark, as_if_large):
    with apply_default_conf(spark, {BUCKET_RECORDS_CONF_KEY: "4000"}):
        yield


@pytest.fixture(scope="session")
def vocabularies():
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        pytest.skip(f"{TOKENIZER_DIR_ENV_VAR} does not name a folder of vocabularies")
    return os.environ[TOKENIZER_DIR_ENV_VAR]
