"""Stateful streams whose output depends on the previous row: deltas and threshold alerts.

Both process rows in arrival order and expect ascending ``seq`` per site. A poll is out of order
if an earlier batch contained a higher ``seq``. It is flagged and does not revise earlier output;
the batch ``row_deltas`` orders it correctly. A bitmap distinguishes such polls from duplicates.

State between batches is stored in tables. Keyed streaming state would send a site's whole
backlog through one task; this way a batch is chunked like any other table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import utc_date
from meterlake.functions.values import level
from meterlake.operators.counters import delta_columns
from meterlake.operators.joins import lookup_join
from meterlake.operators.ordered import (
    BY_SEQ,
    latest,
    with_preceding_max,
    with_previous,
)
from meterlake.operators.reshape import melt
from meterlake.schema import (
    BOOLEAN,
    DATE,
    DOUBLE,
    HOT_WATER,
    HOUSE_PHASE_COUNTERS,
    LONG,
    POLL_FIELDS,
    STRING,
    SUPPLY,
    TIMESTAMP,
    double_fields,
    build_schema,
)
from meterlake.session import materialize
from meterlake.sources.store import daily_partitioning, monthly_partitioning
from meterlake.streaming.feeds import MicroBatch
from meterlake.streaming.live import DAILY_COMPACTION_BATCHES, Ledger, LiveTable

WATCHED_TEMPERATURES = (SUPPLY, HOT_WATER)


class SeenPolls(Ledger):
    """A bitmap of received polls, with one word for every 64 sequence numbers of a site."""

    _KEY = {"site_id": LONG, "month_start": DATE, "word": LONG}

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(self._KEY | {"bits": LONG})
        super().__init__(
            spark, path, schema, monthly_partitioning("month_start"), self._united
        )

    def _united(self, bitmaps: DataFrame) -> DataFrame:
        return bitmaps.groupBy(*self._KEY).agg(F.bit_or("bits").alias("bits"))

    def admit(self, batch_df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Deduplicate polls within and across batches, and mark the returned ones as seen."""
        bitmap_cols = {
            "month_start": F.trunc(utc_date("time"), "month"),
            "word": F.shiftright("seq", 6),
            "bits": F.expr("shiftleft(1L, int(seq & 63))"),
        }
        seen_df = self._united(self.read_beside(batch_df.withColumns(bitmap_cols)))
        unseen_df = materialize(
            batch_df.distinct()
            .withColumns(bitmap_cols)
            .join(seen_df.withColumnRenamed("bits", "seen"), list(self._KEY), "left")
            .filter("zeroifnull(seen) & bits = 0")
        )
        self.add(self._united(unseen_df), batch)
        return unseen_df.select(batch_df.columns)


def _resume_from_state(
    state_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split on each series' ``seen_seq`` into (in-order rows plus state, out-of-order rows)."""
    joined_df = lookup_join(
        df, state_df.select(*keys, "seen_seq"), keys, "left", salt_by="seq"
    )
    is_out_of_order = F.coalesce(F.col("seq") < F.col("seen_seq"), F.lit(False))
    new_df = joined_df.filter(~is_out_of_order).select(
        *df.columns, F.lit(True).alias("is_new")
    )
    previous_df = state_df.select(*df.columns, F.lit(False).alias("is_new"))
    return new_df.unionByName(previous_df), joined_df.filter(is_out_of_order).select(
        df.columns
    )


class Deltas(LiveTable):
    """Counter deltas relative to the site's latest previously received row.

    A row that has an earlier timestamp than that one, or is out of order, is flagged ``late``:
    it gets null deltas and is skipped as a predecessor.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        counters: Sequence[str] = HOUSE_PHASE_COUNTERS,
    ):
        self._counters = counters
        self.columns = (*POLL_FIELDS, *counters)
        self._row = F.struct("time", "seq", *counters)
        delta_fields = double_fields(f"delta_{name}" for name in counters)
        output_schema = build_schema(
            POLL_FIELDS | {"late": BOOLEAN}, gap_s=LONG, **delta_fields
        )
        self.table = Ledger(
            spark,
            f"{path}/deltas",
            output_schema,
            daily_partitioning(),
            fold_at=DAILY_COMPACTION_BATCHES,
        )
        state_schema = build_schema(
            POLL_FIELDS | {"seen_seq": LONG}, **double_fields(counters)
        )
        self._memory = Ledger(
            spark, f"{path}/memory", state_schema, combine=self._per_site
        )
        self._seen = SeenPolls(spark, f"{path}/seen")
        self.further_tables = self._memory, self._seen

    def _per_site(self, df: DataFrame) -> DataFrame:
        site_state = df.groupBy("site_id").agg(
            F.max("seen_seq").alias("seen_seq"), F.max(self._row).alias("newest")
        )
        return site_state.select("site_id", "seen_seq", "newest.*")

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        polls = self._seen.admit(batch_df, batch)
        in_order_df, out_of_order_df = _resume_from_state(
            self._memory.combined(), polls, BY_SEQ.keys
        )
        is_late = F.coalesce(F.col("time") < F.col("newest.time"), F.lit(False))
        delta_cols = delta_columns("newest", self._counters)
        deltas_df = (
            with_preceding_max(in_order_df, "newest", self._row, BY_SEQ)
            .filter("is_new")
            .withColumns(
                {name: F.when(~is_late, delta) for name, delta in delta_cols.items()}
            )
            .select(*POLL_FIELDS, is_late.alias("late"), *delta_cols)
        )
        late_df = out_of_order_df.select(*POLL_FIELDS, F.lit(True).alias("late"))
        self.table.add(deltas_df.unionByName(late_df, allowMissingColumns=True), batch)
        state_updates = in_order_df.filter("is_new").withColumn(
            "seen_seq", F.col("seq")
        )
        self._memory.add(self._per_site(state_updates), batch)


class ThresholdAlerts(LiveTable):
    """One alert per temperature transition between green and red. Every series starts green.

    Out-of-order values raise no alert and are stored with their level in the ``overtaken`` table.
    """

    _AXIS = BY_SEQ.per("measurement")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        monitored_cols: Sequence[str] = WATCHED_TEMPERATURES,
    ):
        self._watched = monitored_cols
        self.columns = (*POLL_FIELDS, *monitored_cols)
        point_fields = {
            "site_id": LONG,
            "measurement": STRING,
            "seq": LONG,
            "time": TIMESTAMP,
        }
        alert_schema = build_schema(point_fields | {"level": STRING, "value": DOUBLE})
        self.table, self.overtaken = (
            Ledger(
                spark,
                f"{path}/{name}",
                alert_schema,
                monthly_partitioning(utc_date("time")),
            )
            for name in ("alerts", "overtaken")
        )
        state_schema = build_schema(point_fields | {"value": DOUBLE})
        self._memory = Ledger(
            spark, f"{path}/memory", state_schema, combine=self._per_series
        )
        self._seen = SeenPolls(spark, f"{path}/seen")
        self.further_tables = self.overtaken, self._memory, self._seen

    def _per_series(self, points: DataFrame) -> DataFrame:
        return latest(points, self._AXIS.keys, self._AXIS.order)

    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        points = melt(
            self._seen.admit(batch_df, batch), list(POLL_FIELDS), self._watched
        )
        state_df = self._memory.combined().withColumn("seen_seq", F.col("seq"))
        in_order_df, out_of_order_df = _resume_from_state(
            state_df, points, self._AXIS.keys
        )
        current_level = level(F.col("value"))
        previous_level = F.coalesce(level(F.col("previous.value")), F.lit("green"))
        transitions = with_previous(in_order_df, ["value"], self._AXIS).filter(
            F.col("is_new") & (current_level != previous_level)
        )
        self.table.add(
            transitions.select(*points.columns, current_level.alias("level")), batch
        )
        self.overtaken.add(out_of_order_df.withColumn("level", current_level), batch)
        self._memory.add(
            self._per_series(in_order_df.filter("is_new").drop("is_new")), batch
        )
