"""Fixtures for the corpus operators."""

import pytest

from wardlake.llm import tiles


@pytest.fixture
def small_tiles(monkeypatch: pytest.MonkeyPatch) -> None:
    """Reduce the tile size so that even small test inputs are split into multiple tiles."""
    monkeypatch.setattr(tiles, "MIN_BLOCK_ROWS", 1)
    monkeypatch.setattr(tiles, "MAX_BLOCK_ROWS", 12)
