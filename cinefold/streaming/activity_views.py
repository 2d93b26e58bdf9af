"""Streaming views of editor and reader activity: premieres, trends, sessions and stale reads."""

from abc import abstractmethod
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.dates import to_micros, period_index, add_duration, utc_date
from cinefold.model import EDIT_LOGS
from cinefold.operators.intervals import count_events_before, merge_intervals
from cinefold.operators.joins import lookup_join, union_all
from cinefold.operators.ordering import top_k
from cinefold.plans.api.requests import film_lookups
from cinefold.storage.store import Append, Upsert, Write
from cinefold.streaming.arrivals import NewRecords, find_new_records
from cinefold.streaming.view import LiveView


class ActivityView(LiveView):
    """Base class for views over deduplicated events, stored in the `output` table.

    `select` must return the event time as `at`, along with the `event_key` columns.
    """

    event_key: tuple[str, ...]
    output: str
    output_schema: str

    def update(self, batch: DataFrame) -> list[Write]:
        new_events = find_new_records(
            batch, self.store, "events", list(self.event_key), "at"
        )
        return [new_events.record, *self.refresh(new_events)] if new_events else []

    @abstractmethod
    def refresh(self, new_events: NewRecords) -> list[Write]:
        """Return the writes that apply new events to the view."""

    def result(self) -> DataFrame:
        return self.store.read(self.output, self.output_schema)


class PremiereAnnouncements(ActivityView):
    """One announcement for each film that is inserted on the day of its premiere."""

    logs = ("film_edits",)
    event_key = ("edit_id",)
    output = "premieres"
    output_schema = "edit_id bigint, film_id string, title string, creation_date date"

    def select(self, logs: Mapping[str, DataFrame]) -> DataFrame:
        inserts = logs["film_edits"].filter(F.col("op") == "insert")
        premieres = inserts.filter(
            F.col("creation_date") == utc_date(F.col("edited_at"))
        )
        return premieres.select(
            "edit_id",
            "film_id",
            "title",
            "creation_date",
            F.col("edited_at").alias("at"),
        )

    def refresh(self, new_events: NewRecords) -> list[Write]:
        return [Append(self.output, new_events.rows.drop("at"))]


class TrendingFilms(ActivityView):
    """The most viewed films in each sliding window.

    Views are pre-aggregated per film and slide interval. Only windows with new views are re-ranked.
    """

    logs = ("api_requests",)
    event_key = ("request_id",)
    output = "trending"
    output_schema = (
        "window_start timestamp, rank int, film_id string, title string, views bigint"
    )

    window = timedelta(hours=6)
    step = timedelta(hours=1)
    best = 10

    def select(self, logs: Mapping[str, DataFrame]) -> DataFrame:
        lookups = film_lookups(logs["api_requests"])
        return lookups.select(
            "request_id", "film_id", F.col("requested_at").alias("at")
        )

    def refresh(self, new_events: NewRecords) -> list[Write]:
        step_start = F.timestamp_micros(
            period_index(F.col("at"), self.step) * to_micros(self.step)
        )
        new_counts = new_events.rows.groupBy(step_start.alias("at"), "film_id").agg(
            F.count("*").alias("views")
        )
        new_counts = lookup_join(
            new_counts, self.catalog.films(), "film_id", "left_semi"
        )
        stored_counts = self.store.read("counts", new_counts.schema)
        counts = stored_counts.filter(
            new_events.near(F.col("at"), self.window, self.window)
        ).unionByName(new_counts)

        def assign_windows(df: DataFrame) -> DataFrame:
            length, slide = (
                f"{span.total_seconds()} seconds" for span in (self.window, self.step)
            )
            return df.withColumn("window_start", F.window("at", length, slide)["start"])

        new_steps = new_events.rows.select(step_start.alias("at")).distinct()
        affected_windows = assign_windows(new_steps).select("window_start")
        windowed_counts = lookup_join(
            assign_windows(counts), affected_windows, "window_start", "left_semi"
        )
        totals = windowed_counts.groupBy("window_start", "film_id").agg(
            F.sum("views").alias("views")
        )
        ranked = top_k(
            totals, ["window_start"], [F.desc("views"), "film_id"], self.best
        )
        with_titles = ranked.join(self.catalog.films("title"), "film_id")
        trending = with_titles.select(
            "window_start", "rank", "film_id", "title", "views"
        )
        return [
            Append("counts", new_counts),
            Upsert(self.output, trending, ["window_start"]),
        ]


class EditorSessions(ActivityView):
    """Sessionizes each editor's edits, starting a new session after inactivity longer than `gap`.

    New edits are pre-aggregated to one row per editor and `gap`-length period, so the work per
    editor depends on the time range rather than the number of edits. A late edit can extend a
    stored session or merge two sessions.
    """

    logs = EDIT_LOGS
    event_key = ("log", "edit_id")
    output = "sessions"
    output_schema = (
        "editor_id bigint, session_start timestamp, session_end timestamp, film_edits bigint, "
        "name_edits bigint, link_edits bigint, deletes bigint"
    )

    gap = timedelta(minutes=30)

    def select(self, logs: Mapping[str, DataFrame]) -> DataFrame:
        edits = union_all(
            df.select(
                F.lit(log).alias("log"),
                "edit_id",
                "editor_id",
                "op",
                F.col("edited_at").alias("at"),
            )
            for log, df in logs.items()
        )
        return edits.filter(F.col("editor_id").isNotNull())

    def refresh(self, new_events: NewRecords) -> list[Write]:
        by_period = new_events.rows.groupBy(
            "editor_id", period_index(F.col("at"), self.gap).alias("period")
        )
        partial_sessions = by_period.agg(
            F.min("at").alias("session_start"),
            F.max("at").alias("session_end"),
            *(F.count_if(F.col("log") == log).alias(log) for log in self.logs),
            F.count_if(F.col("op") == "delete").alias("deletes"),
        ).drop("period")
        candidate_sessions = self.result().filter(
            (F.col("session_end") >= add_duration(new_events.first, -self.gap))
            & (F.col("session_start") <= add_duration(new_events.last, self.gap))
        )
        intervals = candidate_sessions.join(
            partial_sessions, "editor_id", "left_semi"
        ).unionByName(partial_sessions)
        sessions = merge_intervals(
            intervals, ["editor_id"], "session_start", "session_end", self.gap
        )
        return [
            Upsert(
                self.output, sessions, ["editor_id", "session_start"], touched=intervals
            )
        ]


class StaleReads(ActivityView):
    """Counts the lookups within `horizon` after each film edit, and how many preceded its commit.

    Edits are never joined to individual lookups. Both metrics are differences of a running count
    of the film's lookups, so a film with many edits and many reads stays cheap to process.
    """

    logs = ("film_edits", "api_requests")
    event_key = ("is_edit", "id")
    output = "stale_reads"
    output_schema = "edit_id bigint, film_id string, reads bigint, stale_reads bigint"

    horizon = timedelta(minutes=10)

    def select(self, logs: Mapping[str, DataFrame]) -> DataFrame:
        edits = logs["film_edits"].select(
            F.lit(True), "edit_id", "film_id", "edited_at", "committed_at"
        )
        reads = film_lookups(logs["api_requests"]).select(
            F.lit(False), "request_id", "film_id", "requested_at"
        )
        columns = ("is_edit", "id", "film_id", "at")
        return union_all([edits.toDF(*columns, "committed_at"), reads.toDF(*columns)])

    def refresh(self, new_events: NewRecords) -> list[Write]:
        event_time = F.col("at")
        is_edit = F.col("is_edit")
        stored_events = self.store.read("events", new_events.rows.schema).filter(
            new_events.near(event_time, self.horizon, self.horizon)
        )
        film_ids = new_events.rows.select("film_id").distinct()
        events = lookup_join(
            stored_events, film_ids, "film_id", "left_semi"
        ).unionByName(new_events.rows)

        end_time = add_duration(event_time, self.horizon)
        visible_time = F.least(F.greatest("committed_at", event_time), end_time)
        boundary_map = F.create_map(
            F.lit("start"),
            event_time,
            F.lit("visible"),
            visible_time,
            F.lit("end"),
            end_time,
        )
        edits = events.filter(
            is_edit & new_events.near(event_time, self.horizon, timedelta(0))
        )
        boundaries = edits.select(
            F.col("id").alias("edit_id"),
            "film_id",
            F.explode(boundary_map).alias("mark", "at"),
        )
        running_counts = count_events_before(
            boundaries, events.filter(~is_edit), ["film_id"], "at", "so_far"
        )

        def count_reads_until(boundary: str) -> Column:
            sign = F.when(F.col("mark") == boundary, 1).when(
                F.col("mark") == "start", -1
            )
            return F.sum(sign * F.col("so_far"))

        metrics = running_counts.groupBy("edit_id", "film_id").agg(
            count_reads_until("end").alias("reads"),
            count_reads_until("visible").alias("stale_reads"),
        )
        return [Upsert(self.output, metrics, ["edit_id"])]
