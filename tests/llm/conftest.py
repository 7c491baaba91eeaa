"""Shared fixtures for the training-data operator tests."""

import random
import re

import pytest

from reelmart.llm import simhash
from reelmart.llm.corpus import get_tokenizer_path
from reelmart.operators import components
from reelmart.scratch import materialize


@pytest.fixture
def dice():
    return random.Random(11)


@pytest.fixture(scope="session")
def tokenizer_path():
    return get_tokenizer_path()


@pytest.fixture
def fingerprint_joins(monkeypatch, capsys):
    """Capture the join strategies and join keys in the query plans for fingerprint matching and clustering."""
    joins = set()

    def materialize_spy(df):
        df.explain()
        joins.update(re.findall(r"(\w+Join) \[(bucket|id)#", capsys.readouterr().out))
        return materialize(df)

    for module in (simhash, components):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return joins
