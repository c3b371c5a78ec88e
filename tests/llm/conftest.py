import pytest

from paytally.llm import chunks, near_dedup, positional_index, sharding
from paytally.operators import joins


@pytest.fixture
def in_small_parts(monkeypatch, sql_settings):
    """Lower the size thresholds so small corpora exercise the code paths for large, skewed data."""
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 8)
    monkeypatch.setattr(joins, "SIEVE_WORDS", 2)
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(near_dedup, "PART_ROWS", 20)
    monkeypatch.setattr(positional_index, "SEGMENT_BYTES", 3000)
    monkeypatch.setattr(positional_index, "BLOCK_BYTES", 200)
    monkeypatch.setattr(sharding, "SPLIT_BITS", 2)
