"""Replay stored tables through a streaming job to test it with restarts and late data.

The tables are first copied to an input directory. For a large backlog, run the job on it directly.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.session import CONCURRENT_WRITER_CONF, configured, new_workspace_path
from meterlake.sources.files import SharedPath
from meterlake.sources.tables import Folder, load
from meterlake.streaming.feeds import Schedule, read_feed
from meterlake.streaming.live import LiveTable

# Files store rows in arrival order, so replaying by row index preserves late arrivals.
FILE_ROW_INDEX = "_metadata.row_index"


def _stage_batches(
    df: DataFrame, columns: Sequence[str], arrival: str, num_batches: int, path: str
) -> None:
    """Write ``df`` to ``path/delivery=N`` in consecutive ``arrival`` ranges of similar size."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = df.agg(F.percentile_approx(arrival, quantiles, 100)).first()[0] or []
    batch_number = sum(
        ((F.col(arrival) > boundary).cast("int") for boundary in boundaries[:-1]),
        F.lit(0),
    )
    batched_df = df.select(*columns, batch_number.alias("delivery"))
    with configured(df.sparkSession, CONCURRENT_WRITER_CONF):
        batched_df.write.partitionBy("delivery").parquet(path, compression="zstd")


def replay(
    spark: SparkSession,
    folder: Folder,
    feeds: Sequence[str],
    job: Callable[..., StreamingQuery],
    columns: Sequence[str] = ("*",),
    arrival: str = FILE_ROW_INDEX,
    num_batches: int = 3,
) -> None:
    """Replay whole tables from ``folder`` through ``job(*streams, schedule=...)`` in batches.

    Only the ``columns`` that the job needs are copied to its input directory. The job stops after
    every batch and resumes from its checkpoint, so it never reads a partially delivered batch.
    """
    workspace = new_workspace_path(spark, "replay")
    stream_config = Schedule(f"{workspace}/checkpoint", period_s=0)
    root = SharedPath(spark, workspace)
    for name in feeds:
        _stage_batches(
            load(spark, folder, name),
            columns,
            arrival,
            num_batches,
            f"{workspace}/staged/{name}",
        )
        (root / f"inbox/{name}").make_folder()
    streams = [read_feed(spark, f"{workspace}/inbox/{name}", name) for name in feeds]
    for batch_number in range(num_batches):
        for name in feeds:
            if (
                staged_path := root / f"staged/{name}/delivery={batch_number}"
            ).exists():
                staged_path.move_to(root / f"inbox/{name}/{batch_number}")
        job(*streams, schedule=stream_config).awaitTermination()


def backfill(
    live_table: LiveTable, folder: Folder, arrival: str = FILE_ROW_INDEX
) -> DataFrame:
    """Replay a live table's feed from ``folder`` and return the result."""
    replay(
        live_table.table.spark,
        folder,
        [live_table.feed],
        live_table.follow,
        live_table.columns,
        arrival,
    )
    return live_table.current()
