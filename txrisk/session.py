"""SparkSession creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    # One micro-batch of payment scoring generates more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Use RocksDB because streaming state holds days of payments, too much for the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_override_lock = RLock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the given settings, keeping any existing state store config."""
    merged_settings = STARTUP_SETTINGS | dict(settings or {})
    spark = (
        SparkSession.builder.appName("txrisk").config(map=merged_settings).getOrCreate()
    )
    for key, value in STATE_STORE_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override SQL settings within a ``with`` block, using a lock to prevent concurrent overrides."""
    with _override_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
