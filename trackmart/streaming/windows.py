"""Event-time streaming jobs that update the results of earlier periods when late events arrive."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    when,
)

from trackmart.functions.numbers import floor_to_multiple
from trackmart.functions.times import (
    DAY_MS,
    HOUR_MS,
    partition_date,
    clamp_epoch_ms,
    utc_time,
)
from trackmart.operators.filters import filter_complete_rows
from trackmart.operators.joins import get_task_count
from trackmart.operators.loads import upsert
from trackmart.operators.ordering import top_per_group
from trackmart.star.events import (
    IS_PLAY,
    SUBMIT_UPGRADE_PAGE,
    TRACK_KEY,
    UPGRADE_PAGE,
    plays,
)
from trackmart.storage import TableSpec, Warehouse, materialize, materialize_measured
from trackmart.storage.rewrites import rewrite_files
from trackmart.streaming.job import StreamJob

HALF_HOUR_MS = HOUR_MS // 2


class IncrementalWindowView(StreamJob):
    """A materialized view of per-period results, updated incrementally for the keys and periods a batch affects.

    Each batch is reduced to partial aggregates, which are appended to `parts` under its load number. The result for a
    period depends on the partials of the periods at the offsets in `reach`. A `period` is identified by its start time
    in epoch milliseconds.
    """

    PARTS: TableSpec
    VIEW: TableSpec
    period_ms: int
    keys: Sequence[str]
    reach: Iterable[int] = (0,)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.parts = self.open_table(self.PARTS)
        self.view = self.open_table(self.VIEW)

    @abstractmethod
    def reduce(self, events: DataFrame) -> DataFrame:
        """Compute partial aggregates from events that already have a `period` column."""

    @abstractmethod
    def update(
        self,
        new_df: DataFrame,
        history_df: DataFrame,
        is_affected: Column,
        load_no: int,
    ) -> None:
        """Apply a batch's partials, `new_df`, to the view.

        `history_df` holds all partials with the same keys that the affected periods depend on, including the new ones.
        """

    def period_of(self, ts: Column) -> Column:
        """Return the start of the period that contains the event time `ts`."""
        return floor_to_multiple(ts, self.period_ms)

    def history_of(self, new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Return the stored partials whose keys appear in `new_df`."""
        return stored_df.join(new_df, list(self.keys), "left_semi")

    def process(self, batch_df: DataFrame, load_no: int) -> None:
        if self.parts.last_load < load_no:
            events_df = batch_df.filter("ts IS NOT NULL").withColumn(
                "period", self.period_of(col("ts"))
            )
            self.parts.append(self.reduce(events_df), load_no)
        if self.view.last_load < load_no:
            new_df = self.parts.read(since=load_no)
            batch_periods = new_df.agg(collect_set("period")).first()[0]
            affected_periods = {
                period - offset * self.period_ms
                for period in batch_periods
                for offset in self.reach
            }
            input_periods = {
                period + offset * self.period_ms
                for period in affected_periods
                for offset in self.reach
            }
            history_df = self.history_of(
                new_df, self.parts.read().filter(_period_filter(input_periods))
            )
            self.update(new_df, history_df, _period_filter(affected_periods), load_no)

    def result(self) -> DataFrame:
        return self.view.read().drop("period", self.VIEW.partition_by or "period")


def _build_partials_spec(name: str, **columns: str) -> TableSpec:
    """Build the spec for a partials table, clustered by period so that Parquet statistics enable data skipping."""
    return TableSpec(
        name, {"period": "bigint", **columns}, cluster_by=("period", *columns)
    )


def _period_filter(periods: Iterable[int]) -> Column:
    in_list = ", ".join(f"{period}L" for period in sorted(periods))
    return expr(f"period IN ({in_list})" if in_list else "false")


class HourlyPlays(IncrementalWindowView):
    """Play count, exact distinct listener count and listening time per hour and level."""

    PARTS = _build_partials_spec(
        "hourly_user_plays",
        level="string",
        user_id="bigint",
        plays="bigint",
        seconds="double",
    )
    VIEW = TableSpec(
        "hourly_plays",
        {
            "period": "bigint",
            "hour_start": "timestamp_ntz",
            "level": "string",
            "plays": "bigint",
            "listeners": "bigint",
            "seconds": "double",
        },
    )
    period_ms = HOUR_MS
    keys = ("period", "level", "user_id")

    def reduce(self, events: DataFrame) -> DataFrame:
        per_user = (
            plays(events)
            .fillna("unknown", ["level"])
            .groupBy("period", "level", "user_id")
        )
        return per_user.agg(
            expr("count(*) AS plays"), expr("coalesce(sum(length), 0) AS seconds")
        )

    def update(
        self,
        new_df: DataFrame,
        history_df: DataFrame,
        is_affected: Column,
        load_no: int,
    ) -> None:
        """Add the batch's deltas to the view. A user is a new listener if the key has no earlier partial."""
        new_listeners_df = (
            history_df.groupBy(*self.keys)
            .agg(expr("count(*) AS listeners"))
            .filter("listeners = 1")
        )
        combined_df = (
            self.view.read()
            .unionByName(new_df, True)
            .unionByName(new_listeners_df, True)
        )
        sum_exprs = [
            expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("plays", "listeners", "seconds")
        ]
        hourly_df = combined_df.groupBy("period", "level").agg(*sum_exprs)
        self.view.replace(
            hourly_df.withColumn("hour_start", utc_time(col("period"))), load_no
        )


class TrendingSongs(IncrementalWindowView):
    """The five most played tracks in each 24-hour window, sliding every six hours."""

    PARTS = _build_partials_spec(
        "track_plays", artist="string", song="string", plays="bigint"
    )
    VIEW = TableSpec(
        "trending_songs",
        {
            "period": "bigint",
            "window_start": "timestamp_ntz",
            "position": "int",
            "artist": "string",
            "song": "string",
            "plays": "bigint",
        },
    )
    period_ms = 6 * HOUR_MS
    keys = TRACK_KEY
    reach = range(4)
    places = 5
    parts_per_task = 100_000

    def reduce(self, events: DataFrame) -> DataFrame:
        return (
            plays(events, *TRACK_KEY)
            .groupBy("period", *TRACK_KEY)
            .agg(expr("count(*) AS plays"))
        )

    def history_of(self, new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Return the stored partials for the batch's tracks, hash-partitioned by track.

        The partition count scales with the input to keep tasks small. Each task can then aggregate its tracks locally
        and emit only its top N.
        """
        num_partitions = max(
            get_task_count(stored_df), -(-stored_df.count() // self.parts_per_task)
        )
        tracks_df = (
            new_df.select(*TRACK_KEY).repartition(num_partitions, *TRACK_KEY).distinct()
        )
        return stored_df.repartition(num_partitions, *TRACK_KEY).join(
            tracks_df.hint("shuffle_hash"), list(TRACK_KEY)
        )

    def update(
        self,
        new_df: DataFrame,
        history_df: DataFrame,
        is_affected: Column,
        load_no: int,
    ) -> None:
        """Recount only the batch's tracks. Play counts never decrease, so no other track can enter the top N."""
        window_start = explode(
            array(*(col("period") - offset * self.period_ms for offset in self.reach))
        )
        windowed_df = history_df.withColumn("period", window_start).filter(is_affected)
        totals = windowed_df.groupBy("period", *TRACK_KEY).agg(
            expr("sum(plays) AS plays")
        )
        by_track = (
            self._chart(totals)
            .unionByName(self.view.read().drop("window_start"))
            .groupBy("period", *TRACK_KEY)
        )
        top_tracks_df = self._chart(by_track.agg(expr("max(plays) AS plays")))
        self.view.replace(
            top_tracks_df.withColumn("window_start", utc_time(col("period"))), load_no
        )

    def _chart(self, totals: DataFrame) -> DataFrame:
        return top_per_group(
            totals, ["period"], [desc("plays"), *TRACK_KEY], self.places
        )


class UpgradeAttribution(IncrementalWindowView):
    """Attribute each upgrade to the user's upgrade page views within a 30-minute lookback window."""

    PARTS = _build_partials_spec(
        "upgrade_steps", user_id="bigint", ts="bigint", is_view="boolean"
    )
    VIEW = TableSpec(
        "upgrades",
        {
            **dict.fromkeys(
                ("user_id", "submit_ts", "views", "last_view_ts"), "bigint"
            ),
            "submit_date": "date",
        },
        key=("submit_date", "user_id", "submit_ts"),
        partition_by="submit_date",
        cluster_by=("user_id", "submit_ts"),
    )
    period_ms = DAY_MS
    keys = ("user_id",)
    reach = (-1, 0)
    lookback_ms = HALF_HOUR_MS

    def period_of(self, ts: Column) -> Column:
        """Return the period of `ts`, clamped to the first or last period to match the view's date partitions."""
        return super().period_of(clamp_epoch_ms(ts))

    def reduce(self, events: DataFrame) -> DataFrame:
        funnel_df = events.filter(
            col("page").isin(UPGRADE_PAGE, SUBMIT_UPGRADE_PAGE)
        ).filter("user_id IS NOT NULL")
        return funnel_df.select(
            "period", "user_id", "ts", (col("page") == UPGRADE_PAGE).alias("is_view")
        ).distinct()

    def update(
        self,
        new_df: DataFrame,
        history_df: DataFrame,
        is_affected: Column,
        load_no: int,
    ) -> None:
        upsert(
            self.view,
            materialize(self._linked(history_df).filter(is_affected)),
            ["views"],
        )

    def _linked(self, partials_df: DataFrame) -> DataFrame:
        """Compute the view count and last view time in each submit's lookback window, without a range join.

        Time is split into buckets of the lookback length, so a submit's lookback covers the start of its own bucket and
        the end of the previous one. A marker row in each of the two buckets picks up the running aggregates there.
        """
        markers_df = partials_df.distinct().selectExpr(
            "*",
            f"explode(if(is_view, array(ts), array(ts, ts - {self.lookback_ms}))) AS at",
            "if(is_view, ts, NULL) AS view_ts",
        )
        window = Window.partitionBy(
            "user_id", floor_to_multiple(col("at"), self.lookback_ms)
        )
        is_own_bucket = col("at") == col("ts")

        def over_lookback(agg_expr: Column) -> Column:
            prefix_agg = agg_expr.over(window.orderBy("at"))
            suffix_agg = agg_expr.over(window.orderBy(desc("at")))
            return when(is_own_bucket, prefix_agg).otherwise(suffix_agg)

        running_df = markers_df.withColumns(
            {
                "views": over_lookback(count("view_ts")),
                "last": over_lookback(F.max("view_ts")),
            }
        )
        by_submit = running_df.filter("NOT is_view").groupBy(
            "period", "user_id", col("ts").alias("submit_ts")
        )
        attributed_df = by_submit.agg(
            expr("sum(views) AS views"), expr("max(last) AS last_view_ts")
        )
        return attributed_df.withColumn("submit_date", partition_date(col("submit_ts")))


class ListeningSpells(StreamJob):
    """Sessionize each user's events, starting a new session after more than 30 minutes of inactivity.

    The stored sessions serve as the job's state. They are partitioned by end date and clustered by user, and a batch
    rewrites only the files containing sessions that it may extend.
    """

    SPELLS = TableSpec(
        "listening_spells",
        {
            **dict.fromkeys(
                ("user_id", "start_ts", "end_ts", "events", "plays"), "bigint"
            ),
            "end_date": "date",
        },
        partition_by="end_date",
        cluster_by=("user_id",),
    )
    gap_ms = HALF_HOUR_MS

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.spells = self.open_table(self.SPELLS)

    def process(self, batch_df: DataFrame, load_no: int) -> None:
        if self.spells.last_load >= load_no:
            return
        # Events in the same time bucket are less than the session gap apart, so they can be pre-aggregated. This caps
        # each user at 48 partial sessions per day, regardless of event volume.
        bucket = floor_to_multiple(col("ts"), self.gap_ms).alias("slot")
        by_bucket = filter_complete_rows(batch_df, ["user_id", "ts"]).groupBy(
            "user_id", bucket
        )
        partials_df = by_bucket.agg(
            expr("min(ts) AS start_ts"),
            expr("max(ts) AS end_ts"),
            expr("count(*) AS events"),
            expr(f"count_if({IS_PLAY}) AS plays"),
        )
        partials_df, metrics = materialize_measured(
            partials_df.drop("slot"),
            since=partition_date(F.min("start_ts") - self.gap_ms),
        )
        user_bounds_df = partials_df.groupBy("user_id").agg(
            (F.min("start_ts") - self.gap_ms).alias("earliest"),
            (F.max("end_ts") + self.gap_ms).alias("latest"),
        )
        recent_df = self.spells.read(with_file=True).filter(
            col("end_date") >= metrics["since"]
        )
        overlapping_df = recent_df.join(user_bounds_df, "user_id").filter(
            "end_ts >= earliest AND start_ts <= latest"
        )

        def merge_sessions(stored_df: DataFrame) -> DataFrame:
            matched_df, unmatched_df = (
                stored_df.join(partials_df, "user_id", how)
                for how in ("left_semi", "left_anti")
            )
            return (
                self._merged(partials_df.unionByName(matched_df.drop("end_date")))
                .drop("spell")
                .unionByName(unmatched_df)
            )

        rewrite_files(self.spells, overlapping_df, merge_sessions, load_no)

    def result(self) -> DataFrame:
        return self.spells.read().drop("end_date")

    def _merged(self, partials_df: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("start_ts")
        prev_max_end_ts = F.max("end_ts").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = partials_df.withColumn(
            "is_break", col("start_ts") - prev_max_end_ts > self.gap_ms
        )
        by_session = flagged_df.withColumn(
            "spell", count_if("is_break").over(user_window)
        ).groupBy("user_id", "spell")
        return by_session.agg(
            expr("min(start_ts) AS start_ts"),
            expr("max(end_ts) AS end_ts"),
            expr("sum(events) AS events"),
            expr("sum(plays) AS plays"),
        ).withColumn("end_date", partition_date(col("end_ts")))
