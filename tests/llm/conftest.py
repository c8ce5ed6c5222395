from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from peerwatch.llm import (
    class_language_model,
    exact_dedup,
    frames,
    jaccard_join,
    parcels,
    shingle_sets,
)

_LARGE_CORPUS_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(params=["small corpus", "large corpus"])
def either_scale(
    request: pytest.FixtureRequest, spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Run a test with default thresholds, then with low ones that force large-corpus code paths."""
    if request.param == "large corpus":
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(parcels, "FAN_OUT", 2)
        monkeypatch.setattr(exact_dedup, "BITS_PER_SPLIT", 1)
        monkeypatch.setattr(jaccard_join, "TREE_BYTES", 20_000)
        monkeypatch.setattr(shingle_sets, "HOT_FREQUENCY", 320)
        monkeypatch.setattr(class_language_model, "MAX_WORDS_IN_TASKS", 40)
        for name, value in _LARGE_CORPUS_SETTINGS.items():
            spark.conf.set(name, value)
    yield
    for name in _LARGE_CORPUS_SETTINGS:
        spark.conf.unset(name)
