import pytest

from rollcall.llm import frames
from rollcall.operators import broadcasts, components, skew


@pytest.fixture
def as_if_large(shuffled, monkeypatch):
    """Force the large-data code paths: salt every duplicate key and disable broadcasts."""
    monkeypatch.setattr(frames, "CROWDED_ROWS", 2)
    monkeypatch.setattr(skew, "HOT_ROWS", 2)
    monkeypatch.setattr(components, "HOT_ROWS", 2)
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 0)
