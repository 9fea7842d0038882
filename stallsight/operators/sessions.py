"""Group each user's events into browsing sessions separated by an inactivity gap.

Time is bucketed into slots as wide as the gap. A user's events in one slot always share a session, so they are
pre-aggregated before sessionization. This limits skew: even the most active user contributes at most one row per slot.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    count_distinct,
    explode,
    lit,
    make_interval,
    pmod,
    sequence,
    session_window,
    struct,
    timestamp_micros,
    unix_micros,
)

from stallsight.operators.history import EVENT_ORDER
from stallsight.operators.joins import lookup_join
from stallsight.workspace import SizedDataFrame, materialize_with_stats

SESSION_SCHEMA = (
    "user_id bigint, session_start timestamp, session_end timestamp, events bigint, products bigint, "
    "first_product string, last_product string"
)


@dataclass(frozen=True)
class Sessionizer:
    """Groups events into sessions, starting a new one after more than ``gap_minutes`` of inactivity."""

    gap_minutes: float = 30

    def __post_init__(self):
        if self._gap < 1:
            raise ValueError("the gap must be longer than 0")

    @property
    def _gap(self) -> int:
        return round(self.gap_minutes * 60 * 10**6)

    def of(self, events: DataFrame) -> DataFrame:
        """Compute all sessions from deduplicated, complete events."""
        return self.summarize(events, self.changed_slots(events))

    def changed_slots(
        self, events: DataFrame, existing_sessions: DataFrame | None = None
    ) -> SizedDataFrame:
        """Return the new bounds, per ``user_id`` and ``slot``, of sessions that ``events`` start, extend or merge."""
        bounds = F.min("event_time").alias("session_start"), F.max("event_time").alias(
            "session_end"
        )
        intervals = events.groupBy("user_id", self._slot("event_time")).agg(
            *bounds, lit(True).alias("is_changed")
        )
        if existing_sessions is not None:
            intervals = intervals.unionByName(
                existing_sessions.select("user_id", "session_start", "session_end"),
                True,
            )
        window_secs = (
            unix_micros("session_end") - unix_micros("session_start") + self._gap
        ).cast("decimal(18)") / 10**6
        merged = intervals.groupBy(
            "user_id", session_window("session_start", make_interval(secs=window_secs))
        ).agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            bool_or("is_changed").alias("is_changed"),
        )
        slots = explode(
            sequence(
                self._slot("session_start"), self._slot("session_end"), lit(self._gap)
            )
        )
        return materialize_with_stats(
            merged.filter("is_changed").select(
                "user_id", slots.alias("slot"), "session_start", "session_end"
            )
        )

    def summarize(self, events: DataFrame, slots: SizedDataFrame) -> DataFrame:
        """Aggregate the sessions in ``slots``. ``events`` must be deduplicated and fully cover those sessions."""
        session_events = lookup_join(
            events.select("*", self._slot("event_time")), slots, ["user_id", "slot"]
        )
        event_count, *first_last = session_aggregates()
        product_count = count_distinct("product_id").alias("products")
        return session_events.groupBy("user_id", "session_start", "session_end").agg(
            event_count, product_count, *first_last
        )

    def flag_superseded(
        self, existing_sessions: DataFrame, slots: SizedDataFrame
    ) -> DataFrame:
        """Add ``is_superseded``, which is true for existing sessions replaced by a session in ``slots``."""
        flags = slots.select("user_id", "slot", lit(True).alias("is_superseded"))
        flagged = lookup_join(
            existing_sessions.select("*", self._slot("session_start")),
            flags,
            ["user_id", "slot"],
            "left",
        )
        return flagged.drop("slot").fillna(False, "is_superseded")

    def earliest_reach(self, time_col: str) -> Column:
        """Return the earliest session end time that an event at ``time_col`` can still extend."""
        return timestamp_micros(unix_micros(time_col) - self._gap)

    def window(self, time_col: str) -> Column:
        """Return the session window to group by in a streaming aggregation."""
        return session_window(time_col, f"{self._gap} microseconds")

    def _slot(self, time_col: str) -> Column:
        return (
            unix_micros(time_col) - pmod(unix_micros(time_col), lit(self._gap))
        ).alias("slot")


def session_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``events``, ``first_product`` and ``last_product``."""
    event = struct(*EVENT_ORDER, "product_id")
    first = F.min(event)["product_id"]
    last = F.max(event)["product_id"]
    return [
        count("*").alias("events"),
        first.alias("first_product"),
        last.alias("last_product"),
    ]
