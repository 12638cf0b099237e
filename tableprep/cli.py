"""Profile, publish and maintain record dumps from the command line."""

import argparse
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from tableprep.badges import live
from tableprep.operators.cleaning import clean
from tableprep.operators.references import (
    find_inclusion_dependencies,
    infer_foreign_keys,
)
from tableprep.plans import dumps, maintenance, profile, publish, selective
from tableprep.plans.history import History
from tableprep.plans.json_load import JsonStore
from tableprep.plans.load import FileLoad
from tableprep.plans.report import Report
from tableprep.plans.revising import NO_BACKLOG, Backlog, CorrectedStore
from tableprep.queries.catalog import QUERIES
from tableprep.sources import xml
from tableprep.sources.parquet import (
    Dataset,
    read_parquet,
    validate_no_overlap,
    write_parquet,
)
from tableprep.sources.scratch import materialize, temporary_tables
from tableprep.streaming import feed as feeds
from tableprep.streaming.corrections import Corrections
from tableprep.streaming.ingest import LineIngest
from tableprep.streaming.runtime import Schedule
from tableprep.streaming.silences import Silences

Command = Callable[[SparkSession, Namespace], Report | None]


def run_profile(spark: SparkSession, args: Namespace) -> Report:
    """Report a dump's size, missing values, distributions and failed checks."""
    if args.format == "parquet":
        return profile.profile(read_parquet(spark, args.source), args.spec, args.report)
    return profile.profile_xml(spark, _create_xml_dump(args), args.spec, args.report)


def run_publish(spark: SparkSession, args: Namespace) -> Report:
    """Clean a dump, replace the yearly store with it and verify the result."""
    on_error = "fail" if args.strict else "null"
    if args.format == "parquet":
        raw = read_parquet(spark, args.source)
        return publish.publish(raw, args.destination, args.spec, on_error, args.report)
    return publish.publish_xml(
        spark,
        _create_xml_dump(args),
        args.destination,
        args.spec,
        args.quarantine,
        on_error,
        args.report,
    )


def run_publish_document(spark: SparkSession, args: Namespace) -> Report:
    """Profile, clean and store one XML document of any size, unless it is damaged."""
    dump = xml.XmlDump(args.source, row_tag=args.row_tag)
    return dumps.publish_document(spark, dump, args.destination, args.spec, args.report)


def run_load_typed(spark: SparkSession, args: Namespace) -> Report:
    """Store XML files of unknown attributes as a table with inferred types."""
    dump = xml.XmlDump(args.source, row_tag=args.row_tag)
    return dumps.load_typed(spark, dump, args.destination, args.report)


def run_publish_nested(spark: SparkSession, args: Namespace) -> Report:
    """Store plain or compressed XML files as a nested table, with every attribute and child."""
    dump = xml.XmlDump(args.source, row_tag=args.row_tag)
    return dumps.publish_nested(spark, dump, args.destination, args.report)


def run_load_json(spark: SparkSession, args: Namespace) -> Report:
    """Store every value of a Parquet table's JSON column, and report its paths and schema."""
    store = JsonStore(spark, args.destination)
    return store.load(
        read_parquet(spark, args.source), args.column, args.key, args.report
    )


def run_references(spark: SparkSession, args: Namespace) -> Report:
    """Find which columns of some Parquet tables refer to which, and count the orphans."""
    paths = dict(table.split("=", 1) for table in args.tables)
    found = materialize(
        find_inclusion_dependencies(
            {n: read_parquet(spark, path) for n, path in paths.items()}
        )
    )
    return Report(inclusions=found, foreign_keys=infer_foreign_keys(found)).save(
        args.report
    )


def run_publish_passing(spark: SparkSession, args: Namespace) -> Report:
    """Publish the rows that keep every rule, and quarantine the rest with their reasons."""
    with _open_raw_table(spark, args) as raw:
        return selective.publish_valid_rows(
            raw, args.destination, args.quarantine, args.spec, report_to=args.report
        )


def run_dedupe(spark: SparkSession, args: Namespace) -> Report:
    """Publish the most complete row of each key."""
    with _open_raw_table(spark, args) as raw:
        return selective.publish_deduplicated(
            raw, args.destination, args.spec, args.report
        )


def run_gate(spark: SparkSession, args: Namespace) -> Report:
    """Publish a dump only if it is no dirtier than an earlier one of the same format."""
    with _open_raw_table(spark, args) as raw, _open_raw_table(
        spark, args, args.earlier
    ) as earlier:
        return selective.publish_with_quality_gate(
            raw, earlier, args.destination, args.spec, report_to=args.report
        )


def run_verify(spark: SparkSession, args: Namespace) -> Report:
    """Check a store against the dump it should hold; exit with an error if it does not."""
    with _open_raw_table(spark, args) as raw:
        store = publish.yearly_store(spark, args.destination, args.spec)
        report = publish.verify(store, clean(raw, args.spec), args.report)
    report.require_matches("verification", "stored_schema")
    return report


def run_refresh(spark: SparkSession, args: Namespace) -> Report:
    """Bring a store up to a new dump, rewriting only the years that differ."""
    with _open_raw_table(spark, args) as raw:
        return maintenance.refresh(raw, args.destination, args.spec, args.report)


def run_load(spark: SparkSession, args: Namespace) -> Report:
    """Add the XML files that a store lacks, resuming after any stop."""
    dump = xml.XmlDump(args.source, row_tag=args.row_tag)
    load = FileLoad(spark, dump, args.destination, args.spec, args.files_per_batch)
    load.run(args.max_batches)
    return Report(files=load.account())


def run_merge(spark: SparkSession, args: Namespace) -> Report:
    """Upsert a Parquet table of feed messages into a store."""
    messages = read_parquet(spark, args.source)
    if args.defer:
        store = CorrectedStore(spark, args.destination, args.spec)
        return store.add(messages, report_to=args.report)
    return maintenance.merge(
        messages, args.destination, args.spec, report_to=args.report
    )


def run_settle(spark: SparkSession, args: Namespace) -> None:
    """Write the changes that 'merge' or 'follow current' deferred into the store's own folders."""
    open_table = feeds.current_table if args.table == "current" else CorrectedStore
    open_table(spark, args.destination, args.spec).settle()


def run_history(spark: SparkSession, args: Namespace) -> Report:
    """Add a Parquet dump, or feed messages if it has their ids, to the history of all versions."""
    validate_no_overlap(spark, args.destination, args.source)
    history = History(spark, args.destination, args.spec)
    rows = read_parquet(spark, args.source)
    add = history.add_feed if feeds.MESSAGE_ID in rows.columns else history.add_dump
    return add(rows, args.time, args.report)


def run_versions(spark: SparkSession, args: Namespace) -> None:
    """Store a Parquet table of keys and times with the versions that a history has for them."""
    validate_no_overlap(spark, args.destination, args.source, args.history)
    history = History(spark, args.history, args.spec)
    rows = read_parquet(spark, args.source)
    found = history.versions_at(rows, args.key, args.time, args.just_before)
    write_parquet(found, args.destination)


def run_compact(spark: SparkSession, args: Namespace) -> Report:
    """Rewrite the fragmented years of a store into few files."""
    store = Dataset.found_at(spark, args.destination, [args.spec.year])
    return maintenance.compact(store, args.max_file_rows, args.report)


def run_ingest(spark: SparkSession, args: Namespace) -> Report:
    """Stream files of one record per line into a store and a quarantine."""
    ingest = LineIngest(spark, args.destination, args.quarantine, args.spec)
    dump = xml.XmlDump(args.source, "lines", args.row_tag)
    ingest.start(dump, Schedule(args.checkpoint, args.interval)).awaitTermination()
    return Report(files=ingest.account())


def run_follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from a folder in which Parquet files of feed messages arrive."""
    feed = feeds.Feed(spark, args.source, args.spec)
    path = args.destination
    schedule = Schedule(args.checkpoint, args.interval)
    aside = f"{path}/_keyless"
    backlog = Backlog() if args.defer else NO_BACKLOG
    starters = {
        "messages": lambda: feeds.append_messages(feed, path, schedule),
        "current": lambda: feeds.maintain_current_table(
            feed, path, aside, schedule, backlog
        ),
        "checks": lambda: feeds.maintain_daily_checks(feed, path, schedule),
        "daily-awards": lambda: live.maintain_daily_awards(feed, path, schedule),
        "bursts": lambda: live.BurstTracker(spark, path).maintain(feed, schedule),
        "corrections": lambda: Corrections(feed, path).start(schedule),
        "silences": lambda: Silences(feed, path).start(schedule),
    }
    starters[args.table]().awaitTermination()


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made queries on a folder of tables."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        validate_no_overlap(spark, args.output, args.data_dir)
        write_parquet(result, args.output)
    else:
        result.show(50, truncate=False)


def build_parser() -> ArgumentParser:
    root = ArgumentParser(prog="tableprep", description=__doc__)
    root.add_argument(
        "--spec",
        type=resolve_name,
        default="tableprep.badges:BADGES",
        help="the TableSpec of the dump, as module:name (default: %(default)s)",
    )
    root.add_argument("--row-tag", default="row", help="the XML element of a record")
    root.add_argument(
        "--ui", action="store_true", help="serve Spark's web page during the run"
    )
    commands = root.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Command, *paths: str, formats: bool = False, report: bool = True
    ) -> ArgumentParser:
        name = run.__name__.removeprefix("run_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for path in paths:
            command.add_argument(path)
        if formats:
            command.add_argument(
                "--format",
                choices=("documents", "lines", "parquet"),
                default="documents",
                help="Whole XML documents, XML with one record per line, or raw Parquet",
            )
        if report:
            command.add_argument("--report", help="a folder to keep the report in")
        return command

    add(run_profile, "source", formats=True)
    command = add(run_publish, "source", "destination", formats=True)
    command.add_argument(
        "--quarantine", help="a folder for ill-formed files and corrupt lines"
    )
    command.add_argument(
        "--strict", action="store_true", help="stop if a value will not convert"
    )
    add(run_publish_document, "source", "destination")
    add(run_load_typed, "source", "destination")
    add(run_publish_nested, "source", "destination")
    add(run_load_json, "source", "column", "key", "destination")
    add(run_references).add_argument("tables", nargs="+", metavar="name=path")
    add(run_publish_passing, "source", "destination", "quarantine", formats=True)
    add(run_dedupe, "source", "destination", formats=True)
    add(run_gate, "source", "earlier", "destination", formats=True)
    add(run_verify, "source", "destination", formats=True)
    add(run_refresh, "source", "destination", formats=True)
    command = add(run_load, "source", "destination", report=False)
    command.add_argument(
        "--files-per-batch", type=int, default=FileLoad.files_per_batch
    )
    command.add_argument(
        "--max-batches", type=int, help="stop after so many; a rerun resumes"
    )
    merge = add(run_merge, "source", "destination")
    command = add(run_settle, report=False)
    command.add_argument("table", choices=("merged", "current"))
    command.add_argument("destination")
    add(run_history, "source", "destination").add_argument(
        "time",
        type=datetime.fromisoformat,
        help="when the latest dump was taken, in UTC",
    )
    add(
        run_versions, "history", "source", "key", "time", "destination", report=False
    ).add_argument(
        "--just-before",
        action="store_true",
        help="leave out changes made at the very time",
    )
    add(run_compact, "destination").add_argument(
        "--max-file-rows", type=int, default=500_000
    )

    ingest = add(
        run_ingest, "source", "destination", "quarantine", "checkpoint", report=False
    )
    follow = add(run_follow, report=False)
    followed = (
        "messages current checks daily-awards bursts corrections silences".split()
    )
    follow.add_argument("table", choices=followed)
    for path in ("source", "destination", "checkpoint"):
        follow.add_argument(path)
    for command in (ingest, follow):
        command.add_argument(
            "--interval", help="such as '5 minutes'; without it, catch up and end"
        )
    for command in (merge, follow):
        command.add_argument(
            "--defer",
            action="store_true",
            help="append upserts, and settle them when many wait",
        )

    command = add(run_query, report=False)
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name:27} {inspect.getdoc(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    command.add_argument("name", choices=QUERIES, metavar="name")
    command.add_argument("data_dir")
    command.add_argument(
        "--output", help="store the result as Parquet instead of showing it"
    )
    return root


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and the other Spark settings come from ``spark-submit``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tableprep").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("tableprep").config(
        "spark.ui.enabled", args.ui
    )
    report = args.run(builder.getOrCreate(), args)
    if report:
        report.pop("stored", None)
        report.show()


def _create_xml_dump(args: Namespace, path: str | None = None) -> xml.XmlDump:
    return xml.XmlDump(path or args.source, args.format, args.row_tag)


@contextmanager
def _open_raw_table(
    spark: SparkSession, args: Namespace, path: str | None = None
) -> Iterator[DataFrame]:
    """The raw table of a dump. XML is parsed once, and must be sound throughout."""
    validate_no_overlap(spark, args.destination, path or args.source)
    if args.format == "parquet":
        yield read_parquet(spark, path or args.source)
        return
    with temporary_tables(spark) as keep:
        entries = keep(_create_xml_dump(args, path).entries(spark, args.spec.fields))
        damaged = xml.rejects(entries).select("file", "problem").take(5)
        if damaged:
            raise ValueError(
                f"the dump is damaged; 'publish' can set the damage aside: {damaged}"
            )
        yield xml.records(entries).drop("file")
