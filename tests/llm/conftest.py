"""Fixtures for the corpus tests."""

import pytest

from vitrine.llm import frames


@pytest.fixture
def as_on_a_cluster(as_on_a_cluster, monkeypatch):
    """Extend the parent fixture to also treat the corpus operators' lookup tables as large."""
    monkeypatch.setattr(frames, "LOOKUP_BYTES", -1)
