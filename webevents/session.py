"""Spark session setup."""

from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Stores streaming state on executor disks instead of the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER
}

# Checkpoints only each batch's state changes, which is fast but leaves them in every partition's write buffer.
STATE_CHANGELOG_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

# Defaults for sessions created by the CLI. Results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_SETTINGS_LOCK = RLock()


def get_spark_session(
    app_name: str = "webevents", log_level: str = "WARN"
) -> SparkSession:
    """Get or create a session, applying any recommended settings not already set by the cluster or ``spark-submit``."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    existing_settings = spark.conf.getAll
    for key, value in RECOMMENDED_SETTINGS.items():
        if key not in existing_settings:
            spark.conf.set(key, value)
    spark.sparkContext.setLogLevel(log_level)
    return spark


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override SQL settings. A stream started inside the block keeps them for its lifetime.

    Session settings are shared across threads, so a lock allows only one thread in such a block at a time.
    """
    with _SETTINGS_LOCK:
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


def run_concurrently(
    spark: SparkSession, job: Callable[[str], None], names: Collection[str]
) -> None:
    """Run ``job`` concurrently for all ``names``, so that one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(names)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(job), name) for name in names
        ]:
            future.result()
