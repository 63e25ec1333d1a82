"""Fixtures for the corpus table directories."""

import pytest


@pytest.fixture(scope="session")
def small_corpus(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def corpus(test_data) -> str:
    return str(test_data / "sf0.01")
