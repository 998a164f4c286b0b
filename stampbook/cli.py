"""The `stampbook` command line."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

import stampbook
from stampbook.commands import STREAMS, Site
from stampbook.jobs import JOBS, SNAPSHOT_ONLY_JOBS, run_job, takes_run_date
from stampbook.maintenance.erasure import TooManyDepartures
from stampbook.quality.star_audit import AuditFailed
from stampbook.session import start_session
from stampbook.settings import SettingsError, read_settings
from stampbook.storage.scratch import removing_work_folders


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stampbook").setLevel(logging.INFO)
    try:
        with removing_work_folders():
            arguments.pop("handler")(**arguments)
    except SettingsError as error:
        parser.exit(2, f"stampbook: {error}\n")
    except (AuditFailed, TooManyDepartures) as error:
        parser.exit(1, f"stampbook: check failed: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("stampbook", description=stampbook.__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(name: str, handler: Callable, summary: str) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(handler=handler)
        return command

    def add_for_site(method: Callable, *selections: str) -> argparse.ArgumentParser:
        command = add(method.__name__.replace("_", "-"), _on_site, method.__doc__)
        command.set_defaults(method=method, feeds=None, targets=None)
        command.add_argument(
            "--config", action="append", required=True, help="may be repeated"
        )
        command.add_argument(
            "--credentials", help="TOML file of user names and passwords"
        )
        command.add_argument(
            "--run-date", type=date.fromisoformat, help="default: today"
        )
        for selection in selections:
            command.add_argument(
                f"--{selection}", nargs="+", help="default: the configured list"
            )
        return command

    add_for_site(Site.ingest, "feeds")
    add_for_site(Site.load, "targets")
    add_for_site(Site.release)
    daily = add_for_site(Site.daily, "feeds", "targets")
    daily.add_argument("--fresh", action="store_true", help="redo finished steps too")
    add_for_site(Site.status)
    add_for_site(Site.preview, "targets").add_argument("--rows", type=int, default=5)
    add_for_site(Site.audit)
    append = add_for_site(Site.append_addresses)
    append.add_argument("folder", help="folder of the JSON files")
    append.add_argument(
        "--quarantine", help="check the lines, and put faulty ones in this folder"
    )
    add_for_site(Site.check_receipts).add_argument(
        "quarantine", help="folder for faulty lines"
    )
    backfill = add_for_site(Site.backfill)
    backfill.add_argument("table", help="folder of the table")
    backfill.add_argument(
        "--dates", nargs="+", type=date.fromisoformat, help="default: all"
    )
    export = add_for_site(Site.export)
    export.add_argument("target")
    export.add_argument("folder", help="new transfer folder")
    for merge in (Site.merge_transactions, Site.merge_consumers, Site.repair_fact):
        add_for_site(merge).add_argument("table", help="folder of the table")
    add_for_site(Site.compact, "feeds").add_argument(
        "--target-mb", type=int, default=128
    )
    archive = add_for_site(Site.archive, "feeds")
    archive.add_argument("folder", help="root folder of the archive")
    archive.add_argument(
        "before", type=date.fromisoformat, help="the first date that stays"
    )
    erase = add_for_site(Site.erase)
    erase.add_argument(
        "--at-most", type=int, help="refuse to erase more consumers than this"
    )
    stream = add_for_site(Site.stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("folder", help="folder of the stream's checkpoint and output")
    stream.add_argument("--every", help='time between batches, such as "5 minutes"')
    publish = add_for_site(Site.publish)
    publish.add_argument(
        "job", choices=sorted(set(JOBS) - SNAPSHOT_ONLY_JOBS), metavar="JOB"
    )
    publish.add_argument("table", help="warehouse table to replace")
    snapshot = add_for_site(Site.snapshot)
    snapshot.add_argument("folder", help="new folder for the snapshot")
    snapshot.add_argument(
        "--address-files", help="folder of JSON address files to include"
    )

    add("jobs", _list_jobs, "List the jobs that `run` offers.")
    run = add("run", _run_job, "Run one job on a staging root or a snapshot folder.")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("data_dir")
    run.add_argument(
        "--output", help="new folder for the result; without it, show the first rows"
    )
    run.add_argument(
        "--run-date", type=date.fromisoformat, help="default: the job's own"
    )
    return parser


def _on_site(
    method, config, credentials, run_date, feeds, targets, **arguments
) -> None:
    run_date = run_date or date.today()
    settings = read_settings(
        *config,
        credentials=credentials,
        variables={"run_date": run_date},
        feeds=feeds,
        targets=targets,
    )
    method(Site(start_session(), settings, run_date), **arguments)


def _list_jobs() -> None:
    for name, job in JOBS.items():
        needs = " (snapshot only)" if name in SNAPSHOT_ONLY_JOBS else ""
        print(f"{name:30}{job.__doc__.splitlines()[0]}{needs}")


def _run_job(
    job: str, data_dir: str, output: str | None, run_date: date | None
) -> None:
    if run_date and not takes_run_date(job):
        raise SettingsError(f"{job} covers all load dates and takes no run date")
    result = run_job(start_session(job), job, data_dir, run_date)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)
