"""Configuration for feed sources, the warehouse, and the SQL statements that load target tables."""

import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

from stampbook.sources import Source
from stampbook.sources.delimited import DelimitedSource
from stampbook.sources.documents import DocumentCollection
from stampbook.sources.relational import RelationalSource
from stampbook.storage.staging import Staging
from stampbook.storage.warehouse import ConnectorWarehouse, FolderWarehouse, Warehouse

PLANS_DIR = Path(__file__).parent / "plans"
SOURCE_TYPES = {
    "relational": RelationalSource,
    "delimited": DelimitedSource,
    "documents": DocumentCollection,
}

_SECTIONS = {"staging", "warehouse", "feeds", "feed_list", "targets", "target_list"}
_SECRET_NAME_PATTERN = re.compile(r"password|secret|token", re.IGNORECASE)
_SECRET_IN_URL_PATTERN = re.compile(r"password=|://[^/@:]+:[^/@]+@", re.IGNORECASE)


class SettingsError(ValueError):
    """Raised when the configuration is invalid."""


@dataclass(frozen=True)
class Target:
    """A warehouse table and the SQL statement that populates it.

    Each staged feed in `feeds` is available to the statement under the feed's name. Warehouse
    tables in `tables` and the results of `queries`, which are pushed down to the warehouse, are
    available under their mapping keys. With `ansi` disabled, an invalid cast returns null instead
    of failing the load. `skewed_keys` holds one query per input, selecting the join keys that the
    statement salts.
    """

    table: str
    statement: str
    feeds: Sequence[str] = ()
    tables: Mapping[str, str] = field(default_factory=dict)
    queries: Mapping[str, str] = field(default_factory=dict)
    skewed_keys: Sequence[str] = ()
    ansi: bool = True


@dataclass(frozen=True)
class WarehouseSettings:
    """Warehouse configuration: a `path` to Parquet tables, or a connector `format` and options.

    See `FolderWarehouse` for `transfer`, and `ConnectorWarehouse` for `splits` and `bulk_load`.
    """

    path: str | None = None
    transfer: str | None = None
    format: str | None = None
    options: Mapping[str, object] = field(default_factory=dict, repr=False)
    splits: Mapping[str, Mapping] = field(default_factory=dict)
    bulk_load: Mapping[str, object] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if bool(self.path) == bool(self.format):
            raise ValueError("give either a path or a format")
        if self.splits and self.format != "jdbc":
            raise ValueError(
                "splits are for the format jdbc; others divide their reads themselves"
            )
        for name, split in self.splits.items():
            RelationalSource(name, **split)

    def open(self, spark: SparkSession) -> Warehouse:
        if self.path:
            return FolderWarehouse(spark, self.path, self.transfer)
        return ConnectorWarehouse(
            spark, self.format, self.options, self.splits, self.bulk_load
        )


@dataclass(frozen=True)
class Settings:
    """Settings for one deployment: staging root, warehouse, and the feeds and targets to run."""

    staging: str
    warehouse: WarehouseSettings
    feeds: Mapping[str, Source]
    targets: Mapping[str, Target]

    def open_staging(self, spark: SparkSession) -> Staging:
        return Staging(spark, self.staging)

    def open_warehouse(self, spark: SparkSession) -> Warehouse:
        return self.warehouse.open(spark)

    def read_target(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a configured target's table from the warehouse."""
        return self.open_warehouse(spark).read(
            _select_by_name(self.targets, [name])[name].table
        )

    def only(
        self, feeds: Sequence[str] | None = None, targets: Sequence[str] | None = None
    ) -> "Settings":
        """Return a copy restricted to the named feeds and targets; None keeps them all."""
        return replace(
            self,
            feeds=_select_by_name(self.feeds, feeds),
            targets=_select_by_name(self.targets, targets),
        )


def read_settings(
    *files: str | Path,
    credentials: str | Path | None = None,
    variables: Mapping[str, object] | None = None,
    feeds: Sequence[str] | None = None,
    targets: Sequence[str] | None = None,
) -> Settings:
    """Merge TOML files over the built-in star schema configuration; later files take precedence.

    `${name}` in a path or option is substituted from `variables`. A feed or the warehouse may
    reference a section of the separate `credentials` file, which is merged into its options. Inline
    passwords are rejected so that the configuration can be kept under version control. `feeds` and
    `targets` override the configured `feed_list` and `target_list`.
    """
    merged: dict = {"feeds": {}, "targets": {}}
    for file in (PLANS_DIR / "star_schema.toml", *map(Path, files)):
        layer = _read_config_layer(file)
        for key in ("feeds", "targets"):
            for name, section in layer.pop(key, {}).items():
                merged[key][name] = merged[key].get(name, {}) | section
        merged |= layer
    if missing := {"staging", "warehouse"} - set(merged):
        raise SettingsError(f"Missing from the configuration: {sorted(missing)}")

    secrets = tomllib.loads(Path(credentials).read_text("utf-8")) if credentials else {}
    resolved = _substitute_variables(
        {key: merged[key] for key in ("staging", "warehouse", "feeds")}, variables
    )
    warehouse = _with_credentials("warehouse", resolved["warehouse"], secrets)
    if "bulk_load" in warehouse:
        warehouse["bulk_load"] = _with_credentials(
            "bulk_load", warehouse["bulk_load"], secrets
        )
    settings = Settings(
        staging=resolved["staging"],
        warehouse=_build_from_section("warehouse", WarehouseSettings, warehouse),
        feeds={
            name: _source(name, feed, secrets)
            for name, feed in resolved["feeds"].items()
        },
        targets={name: _target(name, merged["targets"]) for name in merged["targets"]},
    )
    return settings.only(
        feeds or merged.get("feed_list"), targets or merged.get("target_list")
    )


def _read_config_layer(file: Path) -> dict:
    layer = tomllib.loads(file.read_text("utf-8"))
    if unknown := set(layer) - _SECTIONS:
        raise SettingsError(f"{file}: unknown settings {sorted(unknown)}")
    for target in layer.get("targets", {}).values():
        if "statement_file" in target:
            target["statement"] = (
                file.parent / target.pop("statement_file")
            ).read_text("utf-8")
    return layer


def _substitute_variables(value, variables: Mapping[str, object] | None):
    if isinstance(value, dict):
        return {
            name: _substitute_variables(entry, variables)
            for name, entry in value.items()
        }
    if not isinstance(value, str):
        return value
    try:
        return Template(value).substitute(variables or {})
    except (KeyError, ValueError) as error:
        raise SettingsError(f"Cannot fill in {value!r}: {error}") from error


def _with_credentials(name: str, section: Mapping, secrets: Mapping) -> dict:
    section = dict(section)
    options = section.get("options", {})
    for option, value in options.items():
        if _SECRET_NAME_PATTERN.search(option) or _SECRET_IN_URL_PATTERN.search(
            str(value)
        ):
            raise SettingsError(
                f"{name}: option {option!r} belongs in the credentials file"
            )
    if account := section.pop("credentials", None):
        if account not in secrets:
            raise SettingsError(
                f"{name}: the credentials file has no section {account!r}"
            )
        section["options"] = options | secrets[account]
    return section


def _source(name: str, section: Mapping, secrets: Mapping) -> Source:
    section = _with_credentials(name, section, secrets)
    kind = section.pop("kind", None)
    if kind not in SOURCE_TYPES:
        raise SettingsError(
            f"{name}: kind must be one of {sorted(SOURCE_TYPES)}, not {kind!r}"
        )
    return _build_from_section(name, SOURCE_TYPES[kind], section)


def _target(name: str, sections: Mapping[str, Mapping]) -> Target:
    """Build a target, resolving each input table as a target name or else a warehouse table."""
    tables = {
        table_ref.rpartition(".")[2]: sections.get(table_ref, {}).get(
            "table", table_ref
        )
        for table_ref in sections[name].get("tables", ())
    }
    return _build_from_section(
        name, Target, {"table": name, **sections[name], "tables": tables}
    )


def _build_from_section(name: str, config_class: type, section: Mapping):
    try:
        return config_class(**section)
    except (TypeError, ValueError) as error:
        raise SettingsError(f"{name}: {error}") from error


def _select_by_name(configured: Mapping, names: Sequence[str] | None) -> Mapping:
    if names is None:
        return configured
    if unknown := set(names) - set(configured):
        raise SettingsError(
            f"Not configured: {sorted(unknown)}; there are {sorted(configured)}"
        )
    return {name: configured[name] for name in names}
