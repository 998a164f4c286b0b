"""Tests for loading and validating settings. All credentials are dummy values."""

from pathlib import Path

import pytest

from stampbook.settings import SettingsError, read_settings

CONF_DIR = Path(__file__).parents[1] / "conf"
MINIMAL_CONFIG = 'staging = "s"\nwarehouse = { path = "w" }\n'


def read(tmp_path, *config_texts, **kwargs):
    paths = [tmp_path / f"{index}.toml" for index in range(len(config_texts))]
    for path, text in zip(paths, config_texts):
        path.write_text(text)
    return read_settings(*paths, **kwargs)


def test_example_config_loads_and_hides_credentials_from_repr():
    settings = read_settings(
        CONF_DIR / "site.example.toml",
        credentials=CONF_DIR / "credentials.example.toml",
        variables={"run_date": "2020-11-17"},
    )
    assert list(settings.feeds) == ["SB", "OL", "CP", "ADDR"]
    assert settings.feeds["OL"].path.endswith("/2020-11-17")
    assert settings.feeds["SB"].options["password"] == "PASSWORD"
    assert "PASSWORD" not in repr(settings)
    assert settings.targets["RTL_TXN_FCT"].tables == {"REGIS_DIM": "mart.regis_dim"}


def test_later_files_add_targets_and_arguments_override_target_list(tmp_path):
    (tmp_path / "extra.sql").write_text("SELECT '$1'")
    extra_config = """
        target_list = ["EXTRA"]
        targets.EXTRA = { statement_file = "extra.sql", tables = ["crm.stores"] }
    """
    (target,) = read(tmp_path, MINIMAL_CONFIG, extra_config).targets.values()
    assert (target.table, target.statement) == ("EXTRA", "SELECT '$1'")
    assert target.tables == {"stores": "crm.stores"}
    assert list(
        read(tmp_path, MINIMAL_CONFIG, extra_config, targets=["CHILD_DIM"]).targets
    ) == ["CHILD_DIM"]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('stagign = "s"', "unknown settings"),
        ('staging = "${nowhere}"', "nowhere"),
        ('feed_list = ["SB"]', "Not configured"),
        ('feeds.X = { kind = "ftp" }', "kind must be"),
        ('feeds.X = { kind = "delimited", path = "p", colums = [] }', "colums"),
        (
            'feeds.X = { kind = "delimited", path = "p", header = false }',
            "declared columns",
        ),
        ('targets.X = { table = "t" }', "statement"),
        (
            'warehouse = { path = "w", splits.T.split_column = "id" }',
            "for the format jdbc",
        ),
        (
            'warehouse = { format = "jdbc", splits.T.ranges = 4 }',
            "split_column or predicates",
        ),
        ("warehouse = {}", "either a path or a format"),
        ('warehouse = { format = "jdbc", credentials = "w" }', "no section"),
        (
            'warehouse = { format = "jdbc", options = { password = "x" } }',
            "credentials file",
        ),
        (
            'warehouse = { format = "jdbc", options = { url = "j?password=x" } }',
            "credentials file",
        ),
        (
            'warehouse = { format = "jdbc", options = { url = "j://u:x@h" } }',
            "credentials file",
        ),
    ],
)
def test_invalid_settings_raise_descriptive_errors(tmp_path, text, complaint):
    with pytest.raises(SettingsError, match=complaint):
        read(tmp_path, MINIMAL_CONFIG, text)
