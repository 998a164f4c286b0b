"""End-to-end CLI tests on a small deployment. All people and addresses are synthetic test data."""

import json
from pathlib import Path

import pytest

from stampbook.cli import main
from stampbook.feeds import RECEIPT_COLUMNS, REGISTRATION_COLUMNS
from stampbook.jobs import JOBS
from stampbook.maintenance.consumers import get_consumer_table
from stampbook.maintenance.late_receipts import get_repairable_fact_table
from stampbook.maintenance.transactions import open_transaction_table
from stampbook.plans.daily import daily_run
from stampbook.streaming.matching import read_matches
from tests.support import (
    collect_multiset,
    november_date,
    collect_rows,
    transaction,
    transactions,
)

SITE_CONFIG_TEMPLATE = """
staging = "{root}/staging"
warehouse.path = "{root}/warehouse"

[feeds.SB]
kind = "relational"
format = "parquet"
table = "{root}/$run_date/sales"
split_column = "app_transaction_id"

[feeds.OL]
kind = "delimited"
path = "{root}/$run_date/receipts"

[feeds.CP]
kind = "delimited"
path = "{root}/$run_date/registrations"

[feeds.ADDR]
kind = "documents"
format = "json"
path = "{root}/collection"
"""


def write(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines))


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    """Run two daily loads: transaction 2's receipt arrives a day late, and consumer C2 leaves."""
    root = tmp_path_factory.mktemp("site")
    write(root / "site.toml", SITE_CONFIG_TEMPLATE.format(root=root))
    address = {"street": "1 Oak Row", "city": "Ash", "state": "North"}
    write(
        root / "json/a.json", json.dumps({"consumer_id": "C2", "address": address}), "{"
    )
    run_cli(
        root, "append-addresses", root / "json", "--quarantine", root / "quarantine"
    )
    first_day_transactions = [transaction(1), transaction(2, "L2")]
    for day, transaction_rows, receipt_lines, registration_lines in [
        (
            12,
            first_day_transactions,
            ["1|L1|a|||||", "junk"],
            ["C1|1|1|L1", "C2|1|2|L2"],
        ),
        (13, [transaction(3)], ["2|L2|a,b|||||", "3|L1|c|||||"], ["C1|1|1|L1"]),
    ]:
        source_dir = root / str(november_date(day))
        transactions(*transaction_rows).drop("ins_dt").write.parquet(
            str(source_dir / "sales")
        )
        write(source_dir / "receipts/r.csv", "|".join(RECEIPT_COLUMNS), *receipt_lines)
        write(
            source_dir / "registrations/r.csv",
            "|".join(REGISTRATION_COLUMNS),
            *registration_lines,
        )
        run_cli(root, "daily", on=day)
    return root


def run_cli(root, command, *args, on=13):
    main(
        [
            command,
            *map(str, args),
            f"--config={root}/site.toml",
            f"--run-date={november_date(on)}",
        ]
    )


def test_daily_run_loads_warehouse(spark, root):
    fact_df = spark.read.parquet(str(root / "warehouse/RTL_TXN_FCT"))
    assert collect_rows(fact_df, "txn_id", "cnsm_id", "ins_ts") == [
        ("3", "C1", november_date(13))
    ]


def test_status_lists_completed_steps(root, capsys):
    run_cli(root, "status")
    assert "|RTL_TXN_FCT|1|1|" in capsys.readouterr().out.replace(" ", "")


def test_preview_shows_rows_for_other_date_without_writing(spark, root, capsys):
    run_cli(root, "preview", "--targets", "REGIS_DIM", on=12)
    assert "C2|" in capsys.readouterr().out
    assert collect_rows(
        spark.read.parquet(str(root / "warehouse/REGIS_DIM")), "cnsm_id"
    ) == [("C1",)]


def test_audit_passes_only_for_loaded_date(root, capsys):
    run_cli(root, "audit")
    with pytest.raises(SystemExit):
        run_cli(root, "audit", on=14)
    assert "REGIS_DIM other_load_date" in capsys.readouterr().err


def test_invalid_lines_are_quarantined_with_file_and_line_number(spark, root):
    run_cli(root, "check-receipts", root / "quarantine", on=12)
    expected_by_feed = {
        "OL": ("r.csv", 3, "too_few_fields"),
        "ADDR": ("a.json", 2, "malformed"),
    }
    for feed, expected in expected_by_feed.items():
        quarantined_df = spark.read.parquet(str(root / "quarantine" / feed))
        assert collect_rows(quarantined_df, "file_name", "line_no", "reason") == [
            expected
        ]


def test_merges_update_tables_incrementally(spark, root, tmp_path):
    for day in (12, 13):
        run_cli(root, "merge-transactions", tmp_path / "sales", on=day)
        run_cli(root, "merge-consumers", tmp_path / "consumers", on=day)
    transactions_df = open_transaction_table(spark, tmp_path / "sales").read()
    consumers_df = get_consumer_table(spark, tmp_path / "consumers").read()
    assert collect_multiset(transactions_df, "outcome") == {
        ("kept",): 2,
        ("inserted",): 1,
    }
    assert dict(collect_rows(consumers_df, "cnsm_id", "is_active")) == {
        "C1": True,
        "C2": False,
    }


def test_backfill_omits_transaction_with_late_receipt_and_repair_recovers_it(
    spark, root, tmp_path
):
    run_cli(root, "backfill", tmp_path / "history")
    run_cli(root, "repair-fact", tmp_path / "fact", on=12)
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "history")), "txn_id"
    ) == collect_multiset(zip("13"))
    assert collect_multiset(
        get_repairable_fact_table(spark, tmp_path / "fact").read(), "txn_id"
    ) == collect_multiset(zip("12"))


def test_repair_uses_card_holders_as_of_run_date_and_rejects_other_dates(
    spark, root, tmp_path, capsys
):
    run_cli(root, "repair-fact", tmp_path, on=12)
    repaired_df = get_repairable_fact_table(spark, tmp_path).read()
    assert dict(collect_rows(repaired_df, "txn_id", "cnsm_id")) == {
        "1": "C1",
        "2": "C2",
    }
    with pytest.raises(SystemExit):
        run_cli(root, "repair-fact", tmp_path, on=13)
    assert "another date" in capsys.readouterr().err


def test_export_writes_target_as_delimited_files(root, tmp_path):
    run_cli(root, "export", "RTL_TXN_FCT", tmp_path / "transfer")
    text = "".join(part.read_text() for part in (tmp_path / "transfer").glob("*.csv"))
    assert "|C1|@NULL@|@NULL@|" in text


def test_stream_processes_available_staged_data(spark, root, tmp_path):
    run_cli(root, "stream", "matching", tmp_path)
    assert collect_multiset(
        read_matches(spark, str(tmp_path)), "app_transaction_id"
    ) == collect_multiset([(1,), (3,)])


def test_report_runs_on_staging_root(spark, root, tmp_path):
    main(
        [
            "run",
            "receipt_arrival_lag",
            f"{root}/staging",
            "--output",
            f"{tmp_path}/lags",
        ]
    )
    lags_df = spark.read.parquet(f"{tmp_path}/lags")
    assert collect_multiset(lags_df, "lag_days", "transactions") == collect_multiset(
        [(0, 2), (1, 1)]
    )


def test_publish_writes_job_result_to_warehouse(spark, root):
    run_cli(root, "publish", "load_registration_dim", "YESTERDAY", on=12)
    published_df = spark.read.parquet(str(root / "warehouse/YESTERDAY"))
    assert collect_multiset(published_df, "cnsm_id", "ins_dt") == collect_multiset(
        [("C1", november_date(12)), ("C2", november_date(12))]
    )


def test_daily_run_on_captured_snapshot_matches_live_fact_table(spark, root, tmp_path):
    run_cli(root, "snapshot", tmp_path)
    replayed_df = daily_run(spark, str(tmp_path), november_date(13))
    live_df = spark.read.parquet(str(root / "warehouse/RTL_TXN_FCT"))
    assert collect_multiset(replayed_df.drop("rtl_txn_key")) == collect_multiset(
        live_df.drop("rtl_txn_key")
    )


def test_compaction_and_erasure_work_in_place(spark, root):
    run_cli(root, "compact")
    run_cli(root, "erase")
    transactions_df = spark.read.parquet(str(root / "staging/SB"))
    member_by_transaction = dict(
        collect_rows(transactions_df, "app_transaction_id", "internal_member_id")
    )
    assert member_by_transaction == {1: "L1", 2: None, 3: "L1"}
    assert spark.read.parquet(str(root / "staging/ADDR")).isEmpty()


def test_jobs_command_lists_all_jobs(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_unconfigured_feed_exits_with_error_message(root, capsys):
    with pytest.raises(SystemExit):
        run_cli(root, "ingest", "--feeds", "XX")
    assert "Not configured: ['XX']" in capsys.readouterr().err


def test_load_for_uningested_date_fails_and_leaves_warehouse_unchanged(
    spark, root, capsys
):
    run_cli(root, "load", "--targets", "CHILD_DIM")
    with pytest.raises(SystemExit):
        run_cli(root, "load", on=30)
    assert "no complete delivery of CP for 2020-11-30" in capsys.readouterr().err
    assert collect_rows(
        spark.read.parquet(str(root / "warehouse/CHILD_DIM")), "ins_dt"
    ) == [(november_date(13),)]


def test_check_receipts_rejects_non_pipe_delimiter(root, capsys):
    write(root / "commas.toml", 'feeds.OL.separator = ","')
    with pytest.raises(SystemExit):
        run_cli(
            root,
            "check-receipts",
            root / "quarantine",
            "--config",
            root / "commas.toml",
        )
    assert "pipe-delimited" in capsys.readouterr().err


def test_release_passes_audit_after_archiving(spark, root, tmp_path):
    write(
        tmp_path / "own.toml",
        f'staging = "{tmp_path}/s"',
        f'warehouse.path = "{tmp_path}/w"',
    )

    def run_isolated(*args, on=13):
        config_args = [f"--config={root}/site.toml", f"--config={tmp_path}/own.toml"]
        main([*map(str, args), *config_args, f"--run-date={november_date(on)}"])

    for day in (12, 13):
        run_isolated("ingest", on=day)
    run_isolated("archive", tmp_path / "archive", november_date(13))
    run_isolated("release")
    with pytest.raises(SystemExit):
        run_isolated("release", on=12)
    run_isolated("audit")
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/archive/SB"), "ins_dt") == {
        (november_date(12),): 2
    }
