"""Spark session configuration and the shared checkpoint directory for intermediate results."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

# These settings improve performance and timestamp readability; they do not affect results.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 has no statistics, which prevents row group pruning on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for each expression is slow on 42-column projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each micro-batch reuses more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets Spark clean up checkpoints from earlier batches while a stream is running.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}
# Tasks writing at most this many partitions keep one file open per partition and skip the sort.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "80"}

# Maps (session, config key) to (original value, reference count of active overrides).
_conf_overrides: dict[tuple, tuple[str, int]] = {}
_conf_overrides_lock = threading.Lock()


def build_session(
    app_name: str = "meterlake", settings: dict | None = None
) -> SparkSession:
    """Get or create a Spark session. Master and resources are left to ``spark-submit``."""
    conf = DEFAULT_SPARK_CONF | (settings or {})
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    override_key = spark._jsparkSession, key
    with _conf_overrides_lock:
        original_value, ref_count = _conf_overrides.get(override_key) or (
            spark.conf.get(key),
            0,
        )
        spark.conf.set(key, value)
        _conf_overrides[override_key] = original_value, ref_count + 1
    try:
        yield
    finally:
        with _conf_overrides_lock:
            original_value, ref_count = _conf_overrides.pop(override_key)
            if ref_count > 1:
                _conf_overrides[override_key] = original_value, ref_count - 1
            else:
                spark.conf.set(key, original_value)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override settings. Other threads see them too, so they must not affect results.

    Overlapping contexts must use the same values. The last to exit restores the originals, because
    a write planned without a sort fails if its setting is reverted before it runs.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_conf(spark, key, value))
        yield


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="meterlake-")
    if urlparse(checkpoint_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/meterlake/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
