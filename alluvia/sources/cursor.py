"""Checkpoint a batch job's read position between runs."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from alluvia.functions.times import ISO_PATTERN, format_iso_timestamp, utc_now
from alluvia.sources.numbered import MarkerLog


class CorruptCursorError(RuntimeError):
    """The stored marker has no valid timestamp, so the last processed position is unknown."""


@dataclass(frozen=True)
class Lookbacks:
    """Lookback windows from a run's start time, used when its marker is missing or corrupt."""

    missing: timedelta = timedelta(hours=24)
    damaged: timedelta = timedelta(hours=1)


@dataclass(frozen=True)
class Progress:
    """Checkpoint state that the next run resumes from."""

    time: datetime | None = None
    commits: Mapping[str, int] = field(default_factory=dict)
    """The last processed commit per entity, if the log has commits."""
    skipped: Mapping[str, Sequence[str]] = field(default_factory=dict)
    """The corrupt files per entity that still need to be merged."""


@dataclass(frozen=True)
class Cursor:
    """A checkpoint directory of numbered JSON markers. The latest marker is the current state."""

    spark: SparkSession
    path: str

    def load(self) -> datetime | None:
        """Return the last saved timestamp, or None if nothing has been saved."""
        return self.progress().time

    def progress(self) -> Progress:
        markers = MarkerLog(self.spark, self.path)
        if not markers.last_number():
            return Progress()
        try:
            marker = markers.last()
            raw_timestamp = marker["last_processed"]
            if not re.fullmatch(ISO_PATTERN, raw_timestamp):
                raise ValueError(f"{raw_timestamp!r} is not an ISO time")
            last_processed = datetime.fromisoformat(raw_timestamp)
        except (ValueError, KeyError, TypeError) as error:
            raise CorruptCursorError(
                f"cannot read the last marker in {self.path}: {error!r}"
            ) from error
        return Progress(
            last_processed, marker.get("commits", {}), marker.get("skipped", {})
        )

    def resume(self, started_at: datetime, lookbacks: Lookbacks | None) -> Progress:
        """Return the position to resume from.

        With ``lookbacks``, a missing or corrupt marker falls back to a lookback window. This keeps
        the job running but skips rows older than the window.
        """
        if lookbacks is None:
            return self.progress()
        try:
            progress = self.progress()
        except CorruptCursorError:
            return Progress(started_at - lookbacks.damaged)
        return progress if progress.time else Progress(started_at - lookbacks.missing)

    def save(self, progress: Progress) -> None:
        timestamps = {
            "last_processed": format_iso_timestamp(progress.time),
            "updated_at": format_iso_timestamp(utc_now()),
        }
        entity_state = {"commits": progress.commits, "skipped": progress.skipped}
        MarkerLog(self.spark, self.path).add(timestamps | entity_state)
