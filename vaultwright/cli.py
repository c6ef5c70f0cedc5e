"""Load, maintain and audit a vault from the command line."""

from __future__ import annotations

import json
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from vaultwright.catalog import discover_queries
from vaultwright.functions.hashing import DIGEST_SQL_TEMPLATES, SHA256
from vaultwright.maintenance import compaction
from vaultwright.maintenance import rekey as rekeying
from vaultwright.maintenance.archive import archive_satellite
from vaultwright.maintenance.late_rows import backfill, load_with_lookback
from vaultwright.maintenance.migration import migrate_row_hash
from vaultwright.maintenance.orphans import restore_missing_keys
from vaultwright.maintenance.retention import purge_deleted
from vaultwright.maintenance.rollback import roll_back
from vaultwright.maintenance.takeover import import_from_warehouse
from vaultwright.plans.guards import KEY_HASH_NOTE
from vaultwright.plans.ledger import LEDGER, get_high_water_mark, next_window
from vaultwright.plans.load import load_vault
from vaultwright.plans.partial import complete_window
from vaultwright.plans.progress import read_load_log
from vaultwright.plans.split_load import load_hub_and_satellite
from vaultwright.plans.staging import land_window, stage_exports
from vaultwright.plans.tasks import TASKS, TaskRun
from vaultwright.plans.transactions import CATEGORY_FEED, DATABASE_SOURCE, TRANSACTIONS
from vaultwright.quality import integrity
from vaultwright.quality.satellites import satellites_out_of_step
from vaultwright.session import create_local_session, get_submitted_session
from vaultwright.sources.database import SourceTable
from vaultwright.sources.exports import read_export_folder
from vaultwright.sources.files import Folder
from vaultwright.sources.folder import table_path
from vaultwright.sources.vault import Vault
from vaultwright.streaming.load import stream_vault
from vaultwright.streaming.sink import run_available_now

AUDITS = {
    "orphans": integrity.orphans,
    "keys": integrity.key_audit,
    "satellites": satellites_out_of_step,
    "ledger": integrity.ledger_continuity,
}


def attach(vault: Vault, args: Namespace) -> None:
    """Start a vault from those of its tables that a data folder holds, without copying them."""
    folder = Folder(vault.spark, args.data)
    tables = [
        table
        for table in (LEDGER, *args.model.tables)
        if folder.exists(f"{table.name}.parquet")
    ]
    vault.attach([(table, table_path(args.data, table)) for table in tables])
    print("attached", ", ".join(table.name for table in tables))


def copy_from(vault: Vault, args: Namespace) -> None:
    """Start a vault by copying its tables and ledger out of a relational warehouse."""
    print(import_from_warehouse(vault, _load_source_table(args.database), args.model))


def stage(vault: Vault, args: Namespace) -> None:
    """Copy the next window to the raw stage, and stop there."""
    print(
        land_window(
            vault, _resolve_feed(vault, args), args.model, args.source, args.end
        )
    )


def load(vault: Vault, args: Namespace) -> None:
    """Run one incremental load."""
    print(
        load_vault(vault, _resolve_feed(vault, args), args.model, args.source, args.end)
    )


def load_overlapping(vault: Vault, args: Namespace) -> None:
    """Run one load that also looks back for changes which came too late for earlier ones."""
    feed = args.model.feed.read(vault.spark, args.feed)
    window = next_window(vault.snapshot(), args.model.name, args.source, args.end)
    print(
        load_with_lookback(
            vault, feed, args.model, args.source, window, timedelta(days=args.days)
        )
    )


def load_validated(vault: Vault, args: Namespace) -> None:
    """Validate a window of a feed, or else the raw stage, and load only the transaction hub and its satellite."""
    database = args.category_database
    categories = (
        _load_source_table(database)
        if database
        else CATEGORY_FEED.read(vault.spark, args.categories)
    )
    print(
        load_hub_and_satellite(
            vault,
            _resolve_feed(vault, args),
            categories,
            args.source,
            args.end,
            args.strict,
            args.model,
        )
    )


def complete(vault: Vault, args: Namespace) -> None:
    """Give all tables the rest of a partly loaded window, and record it."""
    print(complete_window(vault, args.model))


def progress(vault: Vault, args: Namespace) -> None:
    """Show how far each load got, newest first. Running and failed loads are included."""
    _write_or_show(read_load_log(vault).orderBy("logged_at", ascending=False), args)


def stream(vault: Vault, args: Namespace) -> None:
    """Load each delivery of Parquet files to a folder."""
    writer = stream_vault(
        args.model.feed.read_stream(vault.spark, args.feed),
        vault,
        args.model,
        args.source,
    )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def run_start(vault: Vault, args: Namespace) -> None:
    """Fix the window and the delta of a run of named tasks, and reserve the vault for it."""
    print(
        "pending:",
        *TaskRun.start(
            vault, _resolve_feed(vault, args), args.source, args.end, args.model
        ).pending(),
    )


def run_task(vault: Vault, args: Namespace) -> None:
    """Run one task of the active run."""
    print(TaskRun(vault).run_task(args.task))


def run_finish(vault: Vault, args: Namespace) -> None:
    """Publish the active run once all its tasks have succeeded."""
    print(TaskRun(vault).finish())


def run_abandon(vault: Vault, args: Namespace) -> None:
    """Give up the active run."""
    TaskRun(vault).abandon()


def repair(vault: Vault, args: Namespace) -> None:
    """Weave the feed's changes from before the mark into the history."""
    repaired = backfill(
        vault, args.model.feed.read(vault.spark, args.feed), args.model, args.source
    )
    repaired.groupBy("origin").count().show()


def rollback(vault: Vault, args: Namespace) -> None:
    """Undo a source's loads after a point in time."""
    print(
        "the mark is back at",
        roll_back(vault, args.model, args.source, args.to).restore_point,
    )


def compact(vault: Vault, args: Namespace) -> None:
    """Remove redundant satellite or link rows, or merge small files."""
    if args.what == "satellite":
        compaction.compact_satellite(vault, args.model)
    elif args.what == "links":
        compaction.compact_links(vault, args.model)
    else:
        compaction.compact_small_files(vault, [LEDGER, *args.model.tables])


def archive(vault: Vault, args: Namespace) -> None:
    """Move the versions that were superseded by a cutoff to monthly archive folders."""
    print(archive_satellite(vault, args.model, args.cutoff), "versions archived")


def purge(vault: Vault, args: Namespace) -> None:
    """Remove every row of the records that the source had deleted by a time."""
    print(purge_deleted(vault, args.model, args.deleted_by))


def restore_keys(vault: Vault, args: Namespace) -> None:
    """Rebuild the missing hub and reference rows of orphaned keys from the feed."""
    print(
        restore_missing_keys(
            vault, args.model.feed.read(vault.spark, args.feed), args.model, args.source
        )
    )


def migrate(vault: Vault, args: Namespace) -> None:
    """Hash the stored history again after the model's tracked columns have changed."""
    print(migrate_row_hash(vault, args.model), "versions hashed again")


def rekey(vault: Vault, args: Namespace) -> None:
    """Move all keys to another hash function, quarantining the rows whose keys can't be traced."""
    print(rekeying.rekey(vault, args.model, args.to))


def audit(vault: Vault, args: Namespace) -> None:
    """Check the vault's references, keys, link satellites or ledger."""
    _write_or_show(AUDITS[args.what](vault.snapshot(), args.model), args)


def sql(vault: Vault, args: Namespace) -> None:
    """Run Spark SQL over the vault's tables, stages and ledger."""
    vault.snapshot(args.version).create_views()
    _write_or_show(vault.spark.sql(args.statement), args)


def unused(vault: Vault, args: Namespace) -> None:
    """List the data folders that the newest versions no longer need."""
    print(*vault.unused_folders(args.keep), sep="\n")


def _load_source_table(settings: Path) -> SourceTable:
    return SourceTable(**json.loads(settings.read_text()))


def _resolve_feed(vault: Vault, args: Namespace) -> DataFrame | SourceTable | None:
    if args.database:
        return _load_source_table(args.database)
    if args.exports:
        return stage_exports(
            vault, read_export_folder(vault.spark, args.exports), args.model
        )
    return args.model.feed.read(vault.spark, args.feed) if args.feed else None


def _run_job(vault: Vault, args: Namespace) -> None:
    """Run a job with the keys that the vault has, unless its window would run backwards."""
    tables = vault.snapshot()
    key_hash = tables.notes.get(KEY_HASH_NOTE, args.model.key_hash)
    if key_hash != args.model.key_hash:
        args.model = rekeying.with_key_hash(args.model, key_hash)
    if vars(args).get("end") and args.end < (
        mark := get_high_water_mark(tables, args.model.name, args.source)
    ):
        raise SystemExit(
            f"--end lies before the mark, {mark}; roll back to load that time again"
        )
    args.job(vault, args)


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(truncate=40)


TIME = {"type": datetime.fromisoformat, "metavar": "TIME"}

# Each argument as its flag and its argparse settings.
MODEL_OPTION = "--model", {
    "type": pkgutil.resolve_name,
    "metavar": "MODULE:NAME",
    "help": "default: the transactions model",
}
SOURCE_OPTION = "--source", {
    "default": DATABASE_SOURCE,
    "help": "the source system's name in the ledger",
}
END_OPTION = "--end", {**TIME, "help": "where the window ends; default: now"}
FEED_OPTION = "--feed", {"required": True, "help": "a Parquet file or folder"}
EXPORTS_OPTION = "--exports", {"help": "a folder of .csv and .jsonl files"}
DATABASE_OPTION = "--database", {
    "required": True,
    "type": Path,
    "help": "a JSON file with the JDBC url, table and properties",
}
DATA_OPTION = "--data", {"required": True, "help": "a folder of <table>.parquet"}
OUTPUT_OPTION = "--output", {
    "help": "a new folder for the whole result; default: show its first rows"
}
EVERY_OPTION = "--every", {
    "help": "keep running at an interval such as '1 minute'; default: catch up and stop"
}
VERSION_OPTION = "--version", {
    "type": int,
    "help": "the vault version to read; default: the newest",
}

COMMANDS = {
    attach: [MODEL_OPTION, DATA_OPTION],
    copy_from: [MODEL_OPTION, DATABASE_OPTION],
    stage: [MODEL_OPTION, SOURCE_OPTION, END_OPTION],
    load: [MODEL_OPTION, SOURCE_OPTION, END_OPTION],
    load_overlapping: [
        MODEL_OPTION,
        SOURCE_OPTION,
        END_OPTION,
        FEED_OPTION,
        ("--days", {"type": float, "default": 7}),
    ],
    load_validated: [
        MODEL_OPTION,
        SOURCE_OPTION,
        END_OPTION,
        ("--strict", {"action": "store_true"}),
    ],
    complete: [MODEL_OPTION],
    progress: [OUTPUT_OPTION],
    stream: [MODEL_OPTION, SOURCE_OPTION, FEED_OPTION, EVERY_OPTION],
    run_start: [MODEL_OPTION, SOURCE_OPTION, END_OPTION],
    run_task: [("task", {"choices": TASKS})],
    run_finish: [],
    run_abandon: [],
    repair: [MODEL_OPTION, SOURCE_OPTION, FEED_OPTION],
    rollback: [MODEL_OPTION, SOURCE_OPTION, ("--to", {**TIME, "required": True})],
    compact: [MODEL_OPTION, ("what", {"choices": ["satellite", "links", "files"]})],
    archive: [MODEL_OPTION, ("--cutoff", {**TIME, "required": True})],
    purge: [MODEL_OPTION, ("--deleted-by", {**TIME, "required": True})],
    restore_keys: [MODEL_OPTION, SOURCE_OPTION, FEED_OPTION],
    migrate: [MODEL_OPTION],
    rekey: [
        MODEL_OPTION,
        ("--to", {"choices": DIGEST_SQL_TEMPLATES, "default": SHA256}),
    ],
    audit: [MODEL_OPTION, OUTPUT_OPTION, ("what", {"choices": AUDITS})],
    sql: [OUTPUT_OPTION, VERSION_OPTION, ("statement", {})],
    unused: [("--keep", {"type": int, "default": 1, "metavar": "VERSIONS"})],
}

FEED_SOURCE_OPTIONS = [FEED_OPTION, EXPORTS_OPTION, DATABASE_OPTION]
CATEGORY_SOURCE_OPTIONS = [
    ("--categories", FEED_OPTION[1]),
    ("--category-database", DATABASE_OPTION[1]),
]

# Per command: the sets of arguments of which it takes at most one, each with whether it needs one.
MUTUALLY_EXCLUSIVE_OPTIONS = {
    **dict.fromkeys((stage, load, run_start), [(FEED_SOURCE_OPTIONS, True)]),
    load_validated: [(FEED_SOURCE_OPTIONS, False), (CATEGORY_SOURCE_OPTIONS, True)],
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="vaultwright", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of under spark-submit",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str, summary: str, arguments: Sequence[tuple[str, dict]]
    ) -> ArgumentParser:
        command = commands.add_parser(name, help=summary, description=summary)
        for flag, settings in arguments:
            command.add_argument(flag, **settings)
        return command

    for job, arguments in COMMANDS.items():
        command = add(job.__name__.replace("_", "-"), job.__doc__, arguments)
        command.add_argument("--vault", required=True, help="the vault's root folder")
        command.set_defaults(model=TRANSACTIONS, job=job)
        for alternatives, required in MUTUALLY_EXCLUSIVE_OPTIONS.get(job, []):
            kinds = command.add_mutually_exclusive_group(required=required)
            for flag, settings in alternatives:
                kinds.add_argument(flag, **settings | {"required": False})

    name = "name", {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    }
    add(
        "query",
        "Run a ready-made query over a data folder.",
        [name, DATA_OPTION, OUTPUT_OPTION],
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("vaultwright").setLevel(logging.INFO)
    spark = create_local_session(args.local) if args.local else get_submitted_session()
    if "job" in args:
        _run_job(Vault(spark, args.vault), args)
    else:
        _write_or_show(discover_queries()[args.name](spark, args.data), args)
