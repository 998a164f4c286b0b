"""Persistent journal of the finished steps of a daily run."""

from datetime import date

from pyspark.sql import SparkSession

from stampbook.storage import files

_ATTEMPT_PREFIX = "attempt-"
_FRESH = "_fresh"
_RESUMED = "_resumed"
_COMPLETE = "_complete"


class RunJournal:
    """Tracks finished steps as empty marker files, in one folder per run date and attempt."""

    def __init__(self, spark: SparkSession, staging_root: str, run_date: date):
        self.spark = spark
        self.folder = f"{staging_root.rstrip('/')}/_journal/{run_date}"

    def begin(self, fresh: bool = False) -> int:
        """Start the next attempt, resuming the last one if it is unfinished and `fresh` is False."""
        last_attempt = max(self._attempts(), default=0)
        fresh = fresh or last_attempt == 0 or _COMPLETE in self._marks(last_attempt)
        self.record(last_attempt + 1, _FRESH if fresh else _RESUMED)
        return last_attempt + 1

    def record(self, attempt: int, step: str) -> None:
        files.create_marker_file(
            self.spark, f"{self.folder}/{_ATTEMPT_PREFIX}{attempt}/{step}"
        )

    def complete(self, attempt: int) -> None:
        self.record(attempt, _COMPLETE)

    def finished_steps(self) -> dict[str, int]:
        """Map each step finished since the last fresh start to the attempt that finished it."""
        finished: dict[str, int] = {}
        for attempt in self._attempts():
            markers = self._marks(attempt)
            if _FRESH in markers:
                finished.clear()
            finished |= {step: attempt for step in markers if not step.startswith("_")}
        return finished

    def _attempts(self) -> list[int]:
        folders = files.names(self.spark, self.folder, f"{_ATTEMPT_PREFIX}*")
        return sorted(int(name.removeprefix(_ATTEMPT_PREFIX)) for name in folders)

    def _marks(self, attempt: int) -> list[str]:
        return files.names(self.spark, f"{self.folder}/{_ATTEMPT_PREFIX}{attempt}")
