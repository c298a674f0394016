"""Run times and the stamps derived from them.

A load is fixed to one run instant ``T`` so that every part of it (stage, change
sets, merge) uses the same stamps and a rerun reproduces the same ids. Literals are
built from text with an explicit zone, so they do not depend on the session zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimforge.specs import LOCAL_OFFSET_HOURS


def parse_instant(value) -> datetime:
    """Parse an ISO-8601 instant (``Z`` or ``+hh:mm``; no zone means UTC) to aware UTC."""
    if isinstance(value, RunTime):
        return value.instant
    if isinstance(value, datetime):
        dt = value
    else:
        text = str(value).strip().replace(" ", "T", 1)
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        dt = datetime.fromisoformat(text)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def _ntz_text(dt: datetime) -> str:
    return dt.replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")


@dataclass(frozen=True)
class RunTime:
    """One load's run instant and the stamps it implies."""

    instant: datetime

    @classmethod
    def of(cls, value) -> "RunTime":
        return cls(parse_instant(value))

    @property
    def iso(self) -> str:
        return self.instant.strftime("%Y-%m-%dT%H:%M:%S.%fZ")

    @property
    def tag(self) -> str:
        """Compact text usable in a folder name."""
        return self.instant.strftime("%Y%m%dT%H%M%S%fZ")

    def instant_col(self) -> Column:
        return F.lit(self.iso).cast("timestamp")

    @property
    def load_local(self) -> datetime:
        """UTC wall clock of ``T`` plus the local offset, as a naive datetime."""
        return (self.instant + timedelta(hours=LOCAL_OFFSET_HOURS)).replace(tzinfo=None)

    def load_stamp(self) -> Column:
        """``loaddate`` of rows written by this run: local wall clock, no zone."""
        return F.lit(_ntz_text(self.load_local)).cast("timestamp_ntz")

    def expiry_stamp(self) -> Column:
        """``expdate`` of versions closed by this run: the instant ``T`` plus the offset."""
        exp = self.instant + timedelta(hours=LOCAL_OFFSET_HOURS)
        return F.lit(exp.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


@dataclass(frozen=True)
class RunColumn:
    """The run instants of rows that belong to different runs, and the stamps they imply."""

    column: Column

    @property
    def iso(self) -> Column:
        return F.date_format(self.column, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")

    def instant_col(self) -> Column:
        return self.column

    def load_stamp(self) -> Column:
        return self.column.cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(LOCAL_OFFSET_HOURS))


def ntz_literal(dt: datetime) -> Column:
    return F.lit(_ntz_text(dt)).cast("timestamp_ntz")


def instant_literal(dt: datetime) -> Column:
    return F.lit(dt.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


def watermark_threshold(watermark: datetime) -> datetime:
    """Earliest emission instant a run must exceed, given a local-time watermark.

    A record is past the watermark when its emission time, as UTC wall clock plus the
    local offset, is strictly after the watermark. Moving the offset to the watermark
    side keeps the predicate on the bare column, so Parquet can push it down.
    """
    return (watermark - timedelta(hours=LOCAL_OFFSET_HOURS)).replace(tzinfo=timezone.utc)


def daily_schedule(first, last) -> list[RunTime]:
    """Midnight-UTC run times from ``first`` to ``last`` inclusive."""
    start, end = parse_instant(first), parse_instant(last)
    out = []
    t = start
    while t <= end:
        out.append(RunTime(t))
        t += timedelta(days=1)
    return out
