"""Atomic publishing of all targets for a run date, so readers never see a partial load.

Each attempt writes to a new numbered folder under the warehouse path and is published by a single
marker file. Readers use the latest folder with a marker. Output from a failed attempt is never
read or reused.
"""

from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from stampbook.plans.load import load, require_complete_feeds
from stampbook.settings import Settings, SettingsError
from stampbook.storage import files

_PUBLISHED_PREFIX = "_published-"


class Release(NamedTuple):
    """A published load: its run date and the `settings` whose warehouse points to its tables."""

    run_date: date
    settings: Settings


def release(spark: SparkSession, settings: Settings, run_date: date) -> None:
    """Load all targets for the run date and publish them atomically, or raise and publish none."""
    if not settings.warehouse.path:
        raise SettingsError("Releases need a warehouse with a path")
    require_complete_feeds(spark, settings, run_date)
    attempt_number = (
        max(map(int, files.names(spark, _get_releases_folder(settings))), default=0) + 1
    )
    attempt_settings = _get_attempt_settings(settings, f"{attempt_number:08d}")
    files.make_folder(spark, attempt_settings.warehouse.path)
    load(spark, attempt_settings, run_date)
    files.create_marker_file(
        spark, f"{attempt_settings.warehouse.path}/{_PUBLISHED_PREFIX}{run_date}"
    )


def get_current_release(spark: SparkSession, settings: Settings) -> Release | None:
    """Return the latest published release, if any. Published releases are immutable."""
    attempt_names = (
        files.names(spark, _get_releases_folder(settings))
        if settings.warehouse.path
        else []
    )
    for attempt_settings in (
        _get_attempt_settings(settings, name) for name in reversed(attempt_names)
    ):
        for marker in files.names(
            spark, attempt_settings.warehouse.path, f"{_PUBLISHED_PREFIX}*"
        ):
            return Release(
                date.fromisoformat(marker.removeprefix(_PUBLISHED_PREFIX)),
                attempt_settings,
            )
    return None


def _get_releases_folder(settings: Settings) -> str:
    return f"{settings.warehouse.path.rstrip('/')}/_releases"


def _get_attempt_settings(settings: Settings, attempt_name: str) -> Settings:
    warehouse = replace(
        settings.warehouse, path=f"{_get_releases_folder(settings)}/{attempt_name}"
    )
    return replace(settings, warehouse=warehouse)
