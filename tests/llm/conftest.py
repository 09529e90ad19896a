"""Fixtures for the corpus tests."""

import pytest

from tabwright.llm.pieces import resolve_tokenizer_path
from tests.llm.corpora import MANY_SHARDS_CONFIG
from tests.support import configured


@pytest.fixture(params=["few shards", "many shards"])
def either_sharding(request, spark):
    with configured(
        spark, MANY_SHARDS_CONFIG if request.param.startswith("many") else {}
    ):
        yield


@pytest.fixture(scope="session", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_path(request):
    return resolve_tokenizer_path(request.param)
