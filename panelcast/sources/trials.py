"""Persistent hyperparameter search results: the scores of every candidate evaluated on a given input."""

import hashlib
import json
from collections.abc import Callable, Mapping
from dataclasses import asdict
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from panelcast.sources.folders import Folder

TRIAL_SCHEMA = """
    trial_key string, experiment string, model string, settings map<string, string>, scores map<string, double>,
    finished_at timestamp_ltz"""

Scores = Mapping[str, float | None]


class TrialStore:
    """A JSON table with one row per completed trial. Rows are written atomically and are immutable.

    An ``experiment`` identifies everything the scores depend on besides the settings: the input, split and metric.
    """

    def __init__(self, folder: Folder):
        self._folder = folder

    def scores(
        self, experiment: str, settings: Any, evaluate: Callable[[Any], Scores]
    ) -> Scores:
        """Return the cached scores for a settings dataclass. On a cache miss, evaluate it and record the result."""
        key = trial_key(experiment, settings)
        if self._folder.has(f"{key}.json"):
            return self._folder.read_json(f"{key}.json")["scores"]
        trial = {
            "trial_key": key,
            "experiment": experiment,
            "model": type(settings).__name__,
            "settings": {name: str(value) for name, value in asdict(settings).items()},
            "scores": dict(evaluate(settings)),
            "finished_at": datetime.now(UTC).isoformat(),
        }
        self._folder.publish_bytes(f"{key}.json", json.dumps(trial).encode())
        return trial["scores"]

    def read(self) -> DataFrame:
        return self._folder.spark.read.schema(TRIAL_SCHEMA).json(self._folder.path)


def trial_key(experiment: str, settings: Any) -> str:
    serialized = json.dumps(
        [experiment, type(settings).__name__, asdict(settings)],
        sort_keys=True,
        default=str,
    )
    return hashlib.sha256(serialized.encode()).hexdigest()[:32]


def fingerprint(df: DataFrame) -> str:
    """Compute a content hash of a table that is independent of row order, partitioning and file layout."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    n_rows, hash_sum = df.agg(count("*"), F.sum(row_hash.cast("decimal(38)"))).first()
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016x}"
