"""Look up the stored rows adjacent to new polls without scanning the full history for each batch.

A *span* summarizes one site's rows, for one day or for all time: its ``seq`` range and its latest
row. Polls after their site's span continue from that row, however old, and need no partition
reads. For the remaining polls, the daily spans determine which partitions to read.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import utc_date
from meterlake.operators.reshape import max_aggregates
from meterlake.schema import (
    DATE,
    LONG,
    POLL_FIELDS,
    TIMESTAMP,
    TOTAL_COUNTERS,
    double_fields,
    build_schema,
)
from meterlake.session import materialize
from meterlake.sources.files import SharedPath
from meterlake.sources.store import Partitioning, Table, daily_partitioning
from meterlake.sources.tables import scan

_HISTORY_SCHEMA = build_schema(POLL_FIELDS, **double_fields(TOTAL_COUNTERS))
_SPANS_SCHEMA = build_schema(
    {"site_id": LONG, "min_seq": LONG, "max_seq": LONG},
    day=DATE,
    last=build_schema({}, time=TIMESTAMP, seq=LONG, **double_fields(TOTAL_COUNTERS)),
)
_BY_SITE, _BY_DAY = "site", "day"
_MAX_INDEX_WRITES = 32

# Predicates that compare a daily span with the seq and time ranges of its site's new polls.
MAY_CONTAIN = "min_seq <= highest_seq and max_seq >= lowest_seq"
MAY_CONTAIN_OR_PRECEDE = (
    f"({MAY_CONTAIN}) or (day <= latest_day and last.time >= earliest)"
)
_SITE_WINDOW_SQL = "over (partition by site_id order by day)"
MAY_CONTAIN_OR_FOLLOW = f"""
    ({MAY_CONTAIN}) or lag({MAY_CONTAIN}, 1, false) {_SITE_WINDOW_SQL}
    or (last.time >= earliest and lag(last.time <= latest, 1, true) {_SITE_WINDOW_SQL})
"""


class SpanLookupResult(NamedTuple):
    """The matched (site, day) pairs, their distinct dates, and the latest rows of unmatched spans."""

    site_days: DataFrame
    days: list[str]
    last_rows: DataFrame

    def within(self, df: DataFrame) -> DataFrame:
        dated_df = df.withColumn("day", utc_date("time"))
        return dated_df.join(self.site_days, ["site_id", "day"], "left_semi").drop(
            "day"
        )


def _daily_spans(df: DataFrame, *extra_aggs) -> DataFrame:
    return df.groupBy("site_id", utc_date("time").alias("day")).agg(
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
        F.max(F.struct("time", "seq", *TOTAL_COUNTERS)).alias("last"),
        *extra_aggs,
    )


def _widest(spans: DataFrame, *group_columns: str) -> DataFrame:
    min_seq = F.min("min_seq").alias("min_seq")
    return spans.groupBy("site_id", *group_columns).agg(
        min_seq, *max_aggregates(["max_seq", "last"])
    )


def _with_site_spans(daily_spans: DataFrame) -> DataFrame:
    return daily_spans.unionByName(_widest(daily_spans), allowMissingColumns=True)


class History:
    """The polls stored in the Parquet file or directory at ``path``.

    If ``index_path`` is set, spans are stored there, and ``refresh`` reads only the files that
    any job has written since the last refresh. The index is derived data and is rebuilt if
    missing. Without an index, each lookup scans five columns of the full table.
    """

    def __init__(self, spark: SparkSession, path: str, index_path: str | None = None):
        self._table = Table(spark, path, _HISTORY_SCHEMA, daily_partitioning())
        self._index = None
        if index_path:
            partitioning = Partitioning(
                "by", F.when(F.isnull("day"), _BY_SITE).otherwise(_BY_DAY)
            )
            self._index = Table(spark, index_path, _SPANS_SCHEMA, partitioning)
            self._indexed_until = SharedPath(spark, index_path) / "_indexed_until"

    def _rows(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the rows for ``days`` (all by default). The result may include other days too."""
        if days == [] or self._table.parts():
            return self._table.read(days)
        df = scan(self._table.spark, self._table.path, _HISTORY_SCHEMA)
        return df.filter(f"time >= timestamp '{min(days)} 00:00:00Z'") if days else df

    def refresh(self, days: Sequence[str] | None = None) -> None:
        """Update the index incrementally. If given, ``days`` must list every changed partition."""
        if not self._index:
            return
        modified_at = F.col("_metadata.file_modification_time")
        df = self._rows(days)
        watermark = int(self._indexed_until.read_bytes() or -1)
        self._index.open()
        if not df.inputFiles():
            return
        unindexed_df = df.filter(modified_at > F.timestamp_micros(F.lit(watermark)))
        spans = materialize(
            _daily_spans(unindexed_df, F.max(modified_at).alias("written"))
        )
        if (
            watermark := spans.agg(F.unix_micros(F.max("written"))).first()[0]
        ) is not None:
            self._index.append(_with_site_spans(spans.drop("written")))
            self._indexed_until.write_bytes(str(watermark).encode())
        if self._index.writes(_BY_SITE) > _MAX_INDEX_WRITES:
            self.reindex([])

    def reindex(self, days: list[str]) -> None:
        """Recompute the spans for ``days`` after rows were removed, and compact the index."""
        unchanged_spans = self._index.read([_BY_DAY]).filter(
            ~F.col("day").cast("string").isin(days)
        )
        spans = _widest(
            unchanged_spans.unionByName(_daily_spans(self._rows(days))), "day"
        )
        self._index.replace(_with_site_spans(materialize(spans)))

    def reach(self, polls: DataFrame, condition: str) -> SpanLookupResult:
        """Find the (site, day) pairs whose spans satisfy ``condition`` for the given polls."""
        poll_ranges = polls.groupBy("site_id").agg(
            F.min("seq").alias("lowest_seq"),
            F.max("seq").alias("highest_seq"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
            utc_date(F.max("time")).alias("latest_day"),
        )
        last_rows = self._rows([])
        empty_site_days = last_rows.select("site_id", utc_date("time").alias("day"))
        if not self._index:
            spans = _daily_spans(self._rows())
        elif not self._index.parts():
            return SpanLookupResult(empty_site_days, [], last_rows)
        else:
            site_spans = materialize(
                _widest(self._index.read([_BY_SITE])).join(poll_ranges, "site_id")
            )
            in_order = F.expr("lowest_seq > max_seq and earliest >= last.time")
            last_rows = site_spans.filter(in_order).select("site_id", "last.*")
            poll_ranges = site_spans.filter(~in_order).select(poll_ranges.columns)
            if poll_ranges.isEmpty():
                return SpanLookupResult(empty_site_days, [], last_rows)
            spans = _widest(
                self._index.read([_BY_DAY]).join(poll_ranges, "site_id", "semi"), "day"
            )
        spans = materialize(
            spans.join(poll_ranges, "site_id").withColumn("reached", F.expr(condition))
        )
        site_days = spans.filter("reached").select("site_id", "day")
        days = site_days.select(F.col("day").cast("string")).distinct().collect()
        unmatched_df = spans.filter("not reached").select("site_id", "last.*")
        return SpanLookupResult(
            site_days,
            sorted(day for (day,) in days),
            last_rows.unionByName(unmatched_df),
        )

    def near(self, polls: DataFrame) -> DataFrame:
        """Return the counters of stored rows that may match or directly precede the given polls."""
        lookup = self.reach(polls, MAY_CONTAIN_OR_PRECEDE)
        return lookup.within(self._rows(lookup.days)).unionByName(lookup.last_rows)
