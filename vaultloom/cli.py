"""The command line: the options of each command, and running one."""

import argparse
import logging
import pkgutil
from collections.abc import Sequence
from datetime import datetime

from vaultloom import commands
from vaultloom.model import CLIENT, to_naive_utc
from vaultloom.plans.vault_run import STEPS
from vaultloom.quality.health import AUDITS
from vaultloom.queries.catalog import QUERIES
from vaultloom.session import start_session, temporary_scratch
from vaultloom.sources.warehouse import Warehouse


def utc_time(text: str) -> datetime:
    return to_naive_utc(datetime.fromisoformat(text))


def _flag(purpose: str) -> dict:
    return {"action": "store_true", "help": purpose}


WAREHOUSE = {
    "--warehouse": {"required": True, "help": "the warehouse's folder"},
    "--entity": {
        "type": pkgutil.resolve_name,
        "default": CLIENT,
        "help": "an Entity as module:NAME; else the client",
    },
}
FOLDER = {"--folder": {"required": True, "help": "the folder with the input files"}}
OUTPUT = {
    "--output": {
        "help": "a new folder for the result; otherwise its first rows are shown"
    }
}
TIME = {
    "--time": {
        "required": True,
        "type": utc_time,
        "help": "ISO 8601; UTC unless it has an offset",
    }
}
RUN = {
    "--run-id": {"required": True},
    "--run-time": {
        "required": True,
        "type": utc_time,
        "help": "the run's logical time in ISO 8601",
    },
}
PLACEHOLDERS = {
    "--placeholder": {
        "nargs": "+",
        "action": "append",
        "default": [],
        "help": "a name and phone that link nobody",
    }
}
SAFEGUARDS = PLACEHOLDERS | {
    "--dedupe": _flag("load one row per record and snapshot"),
    "--null-token": {"help": "hash this text in place of null attributes"},
    "--guard-sources": _flag(
        "withhold deletions in sources that lost most of their records"
    ),
    "--end-deleted": _flag(
        "end the intervals of masters whose members are all deleted"
    ),
}
PARTIAL_RUN = {
    "--landed": _flag("the snapshot is staged already"),
    "--stop-after": {"choices": STEPS, "default": STEPS[-1]},
}
ATTACH = {
    "--attach": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("TABLE", "PATH"),
    }
}
SOURCES = {
    "--source": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("SOURCE_TABLE", "PATH"),
    }
}
NEW_KEY = {
    "--source-table": {"required": True},
    "--oid": {"required": True, "type": int},
}
PLUS_SIGNS = {"--keep-plus-signs": _flag("stage phones exactly as they are written")}
EVERY = {
    "--every": {"help": "keep running, e.g. '3 minutes'; otherwise stop when caught up"}
}
FOLLOWER = {
    "--keep": {"required": True, "choices": commands.STREAMING_JOBS},
    "--files-per-batch": {"type": int},
}
FAIL_ON = {"--fail-on": {"nargs": "+", "choices": AUDITS, "default": []}}
QUERY_NAME = {"name": {"choices": QUERIES, "metavar": "NAME"}}

COMMANDS = {
    commands.init: ATTACH,
    commands.run: RUN | SOURCES | SAFEGUARDS | PARTIAL_RUN,
    commands.backfill: SAFEGUARDS,
    commands.catch_up: RUN | SAFEGUARDS,
    commands.stream: FOLDER | SAFEGUARDS | EVERY,
    commands.announce: FOLDER | TIME | {"--rows": {"required": True, "type": int}},
    commands.follow: FOLDER | FOLLOWER | EVERY,
    commands.ingest_csv: FOLDER | RUN | PLUS_SIGNS,
    commands.stream_csv: FOLDER | PLUS_SIGNS | EVERY,
    commands.upsert_csv: FOLDER | RUN,
    commands.export_csv: TIME,
    commands.publish: {},
    commands.dimension: TIME | OUTPUT,
    commands.status: {},
    commands.validate: {},
    commands.audit: FAIL_ON,
    commands.fit_late: TIME | RUN,
    commands.repair: RUN,
    commands.unlink: RUN | PLACEHOLDERS,
    commands.rollback: TIME,
    commands.withdraw: {"--run-id": {"required": True}},
    commands.rekey: NEW_KEY,
    commands.archive: TIME,
    commands.compact: {},
    commands.purge: TIME,
    commands.obsolete: {},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vaultloom", description="Incremental Data Vault loading on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )

    def add(
        name: str, purpose: str, options: dict[str, dict]
    ) -> argparse.ArgumentParser:
        subcommand = subcommands.add_parser(name, help=purpose, description=purpose)
        for option, settings in options.items():
            subcommand.add_argument(option, **settings)
        return subcommand

    for job, options in COMMANDS.items():
        add(
            job.__name__.replace("_", "-"), job.__doc__, WAREHOUSE | options
        ).set_defaults(job=job)
    add("list", "List the queries.", {})
    add(
        "query",
        "Run a query on a folder of Parquet tables.",
        QUERY_NAME | FOLDER | OUTPUT,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:26} {' '.join(query.__doc__.split())}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("vaultloom").setLevel(logging.INFO)
    spark = start_session(args.master)
    with temporary_scratch(spark):
        if args.command == "query":
            commands.write_or_show(QUERIES[args.name](spark, args.folder), args.output)
        else:
            args.job(Warehouse(spark, args.warehouse), args)
