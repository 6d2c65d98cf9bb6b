"""Library-specific session settings. They tune how work is partitioned and never affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A join or window key is treated as skewed above this many rows or row pairs.
MAX_ROWS_PER_KEY = "spark.lotledger.skew.maxRowsPerKey"
MAX_PAIRS_PER_KEY = "spark.lotledger.skew.maxPairsPerKey"
# Maximum length of a broadcast key list. Each key takes at most 32 bytes.
MAX_LISTED_KEYS = "spark.lotledger.skew.maxListedKeys"
# A merge compacts every file below this size, so small batches do not accumulate small files.
SMALL_FILE_BYTES = "spark.lotledger.merge.smallFileBytes"

_DEFAULTS = {
    MAX_ROWS_PER_KEY: 100_000,
    MAX_PAIRS_PER_KEY: 250_000,
    MAX_LISTED_KEYS: 1_000_000,
    SMALL_FILE_BYTES: 4 * 2**20,
}


def setting(spark: SparkSession, key: str) -> int:
    """Return the session's value for a library setting, or its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A stream started in the block keeps its own copy."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
