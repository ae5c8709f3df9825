"""Tests for state cached on executors between loop iterations."""

from pathlib import Path
from urllib.parse import urlparse

from canvass.workspace import CachedState, shared_folder


def test_retains_one_checkpoint_and_recovers_from_cache_loss(spark):
    checkpoint_dir = Path(urlparse(shared_folder(spark)).path)
    existing_paths = set(checkpoint_dir.iterdir())
    state = CachedState(spark, spark.sparkContext.parallelize([0, 10], 2), interval=2)
    for step in range(1, 6):
        state.update(state.items.map(lambda x: x + 1))
        assert state.items.map(str).collect() == [str(step), str(10 + step)]
        state.release_outdated()
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert state.items.unpersist(blocking=True).collect() == [5, 15]
    state.close()
    assert set(checkpoint_dir.iterdir()) <= existing_paths
