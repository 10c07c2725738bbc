"""Streaming collector. After reconciliation, its tables match a batch run over all captures.

Micro-batches are append-only: complete polls go to the wide table, and anything that requires a
rewrite goes to a small table of pending polls. That covers incomplete polls, additional captures
of stored polls, and polls stored out of order. Reconciliation runs about hourly, merges the
pending polls into the tables and rewrites only the daily partitions that actually changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.jobs import collector
from meterlake.jobs.collector import MEASURED, Collector, is_complete
from meterlake.operators.joins import lookup_join
from meterlake.operators.ordered import with_previous
from meterlake.operators.reshape import distinct_polls
from meterlake.schema import (
    BOOLEAN,
    DELTAS,
    POLL_FIELDS,
    POLL_KEY,
    READINGS_SCHEMA,
    TOTAL_COUNTERS,
    double_fields,
    build_schema,
)
from meterlake.session import materialize
from meterlake.sources.catalog import Catalog
from meterlake.sources.history import MAY_CONTAIN_OR_FOLLOW
from meterlake.sources.store import Table
from meterlake.streaming.feeds import MicroBatch, Schedule
from meterlake.streaming.live import FOLD_EVERY

_KEY = list(POLL_KEY)
_PENDING_SCHEMA = build_schema(
    POLL_FIELDS | {"late": BOOLEAN}, **double_fields(MEASURED)
)


def _merge_partial_polls(stored_df: DataFrame, polls: DataFrame) -> DataFrame:
    """Merge partial polls into stored rows, flagging ``changed`` or late rows as ``disturbed``."""
    captured_cols = ["time", *MEASURED]
    partial_polls = polls.select(*_KEY, F.struct(*captured_cols).alias("piece"), "late")
    merged_cols = {name: F.expr(f"greatest({name}, piece.{name})") for name in MEASURED}
    return (
        stored_df.withColumn("was", F.struct(*captured_cols))
        .join(partial_polls, _KEY, "left")
        .withColumns(merged_cols | {"time": F.least("time", "piece.time")})
        .withColumn("changed", F.col("was") != F.struct(*captured_cols))
        .selectExpr(
            *stored_df.columns,
            "was.time old_time",
            "changed",
            "changed or late disturbed",
        )
    )


def _rows_to_upsert(merged_df: DataFrame, last_rows: DataFrame) -> DataFrame:
    """Return ``disturbed`` rows and their old or new successors whose values or deltas changed."""

    def find_affected_polls(time_col: str) -> DataFrame:
        polls = distinct_polls(
            merged_df.withColumn("time", F.col(time_col)), "disturbed"
        )
        return with_previous(polls, ["disturbed"]).filter(
            "disturbed or previous.disturbed"
        )

    recomputed_deltas = (
        collector.with_stored_deltas(
            distinct_polls(merged_df, *TOTAL_COUNTERS), last_rows
        )
        .join(
            find_affected_polls("old_time").union(find_affected_polls("time")),
            _KEY,
            "left_semi",
        )
        .select(*_KEY, F.struct(*DELTAS).alias("right"))
    )
    needs_update = F.col("changed") | (F.col("right") != F.struct(*DELTAS))
    stale_df = merged_df.join(recomputed_deltas, _KEY).filter(needs_update)
    return stale_df.withColumns({name: F.col("right")[name] for name in DELTAS})


class StreamCollector(Collector):
    """Unlike the batch job, this lets late captures update a stored poll and its successor."""

    def __init__(
        self,
        catalog: Catalog,
        sensors: DataFrame,
        table: Table,
        quarantine: Table,
        settle_every: int = FOLD_EVERY,
    ):
        super().__init__(catalog, sensors, table, quarantine)
        self._settle_every = settle_every
        self._pending = Table(
            table.spark, f"{quarantine.path}/_pending", _PENDING_SCHEMA
        )

    def _open(self) -> None:
        super()._open()
        self._pending.open()

    def follow(
        self, frames: DataFrame, dumps: DataFrame, schedule: Schedule
    ) -> StreamingQuery:
        """Start collecting from both streams, reconciling every ``settle_every`` batches."""
        self._open()
        captures = collector.label_captures(frames, dumps, self._catalog, self._sensors)
        return schedule.for_each_batch(captures, self._absorb)

    def _absorb(self, captures: DataFrame, batch: MicroBatch) -> None:
        """Process a micro-batch idempotently: re-merging stored or pending polls is a no-op."""
        polls = collector.quantize_readings(collector.pivot_readings(captures))
        polls = materialize(polls.withColumn("resumed", F.lit(False)))
        if self._pending.parts():
            polls = collector.merge_with_earlier_polls(polls, self._pending.read())
        triage = self._triage(polls)
        sort_key = F.struct("time", "seq")
        latest_per_site = triage.near.groupBy("site_id").agg(
            F.max(sort_key).alias("newest")
        )
        is_late = F.coalesce(
            ~F.col("stored") & (sort_key < F.col("newest")), F.lit(False)
        )
        polls = lookup_join(
            triage.polls, latest_per_site, ["site_id"], "left"
        ).withColumn("late", is_late)
        pending_polls = polls.filter(
            F.expr("stored or resumed or late") | ~is_complete()
        )
        self._pending.append(pending_polls.select(_PENDING_SCHEMA.names))
        self._store(triage)
        self._stored.refresh(self.table.parts_of(triage.polls))
        if (batch.number + 1) % self._settle_every == 0:
            self.settle()

    def settle(self) -> None:
        """Reconcile pending polls into both tables. Only call directly while the query is idle."""
        self._open()
        polls = materialize(collector.merge_partial_polls(self._pending.read()))
        if polls.isEmpty():
            return
        triage = self._triage(polls)
        if not triage.polls.filter(is_complete() & ~F.col("stored")).isEmpty():
            self._store(triage)
            self._stored.refresh()
        self._correct(triage.polls.filter(F.col("stored") | is_complete()))
        self._update_quarantine(triage)
        self._waiting.refresh()
        self._pending.replace(self._pending.read(()), clear=self._pending.parts())

    def _correct(self, polls: DataFrame) -> None:
        scan_range = self._stored.reach(polls, MAY_CONTAIN_OR_FOLLOW)
        if not scan_range.days:
            return
        merged_df = materialize(
            _merge_partial_polls(
                scan_range.within(self.table.read(scan_range.days)), polls
            )
        )
        corrections = materialize(_rows_to_upsert(merged_df, scan_range.last_rows))
        times = corrections.select(F.explode(F.array("time", "old_time")).alias("time"))
        if days := self.table.parts_of(times):
            unchanged_df = self.table.read(days).join(corrections, _KEY, "left_anti")
            self.table.replace(
                unchanged_df.unionByName(corrections.select(READINGS_SCHEMA.names)),
                clear=days,
            )
        self._stored.reindex(scan_range.days + days)
