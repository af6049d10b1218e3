"""CLI command handlers. Each handler's docstring is used as its help text."""

import time
from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame

from afterglow.cli import registry
from afterglow.cli.installation import Installation
from afterglow.plans import daily_load, diagnosis, maintenance, table_loads
from afterglow.plans.daily_load import LoadOptions, LoadResult
from afterglow.plans.export import daily_report_export
from afterglow.plans.quality import quality_gate
from afterglow.sources.tables import FULL_SCOPE, Scope
from afterglow.streaming.running import TriggerOptions
from afterglow.tables import ENTITY_TABLES, TASKS

LOADABLE_TABLES = {table.name: table for table in (*ENTITY_TABLES, TASKS)}


def setup(site: Installation, args: Namespace) -> None:
    """Create any missing tables, and the views."""
    maintenance.initialize_warehouse(site.warehouse)


def load(site: Installation, args: Namespace) -> None:
    """Load one day's logs, skipping those that are already loaded."""
    scope = Scope(dt=args.date, cluster=args.cluster)
    start_time = time.monotonic()
    _finalize_run(
        daily_load.load(
            site.logs, site.warehouse, scope, _build_load_options(site, args)
        ),
        start_time,
    )


def redo(site: Installation, args: Namespace) -> None:
    """Drop one day's data from every table, for all clusters, and reload it."""
    options = _build_load_options(site, args)
    start_time = time.monotonic()
    _finalize_run(
        daily_load.reload_day(site.logs, site.warehouse, args.date, options), start_time
    )


def backfill(site: Installation, args: Namespace) -> None:
    """Reload one table for a day, including logs already recorded as loaded."""
    scope = Scope(dt=args.date, cluster=args.cluster)
    table = LOADABLE_TABLES[args.table]
    extraction = _build_load_options(site, args).extraction
    written_df = table_loads.load_table(
        site.logs, site.warehouse, table, scope, extraction
    )
    print(f"wrote {written_df.count()} rows to {site.warehouse.name_of(table)}")


def compact(site: Installation, args: Namespace) -> None:
    """Compact one day's data into fewer, larger files, keeping the latest row per key."""
    tables = filter(site.warehouse.has, LOADABLE_TABLES.values())
    maintenance.compact(site.warehouse, site.warehouse, tables, Scope(dt=args.date))


def check(site: Installation, args: Namespace) -> None:
    """Run the data quality checks on a loaded day."""
    scope = Scope(dt=args.date, cluster=args.cluster)
    _show_summary(
        quality_gate(site.spark, site, scope=scope, rules=site.settings.quality)
    )


def diagnose(site: Installation, args: Namespace) -> None:
    """Write one day's findings and tuning recommendations to the diagnosis table."""
    scope = Scope(dt=args.date, cluster=args.cluster)
    for job in (diagnosis.diagnose_applications, diagnosis.suggest_tuning):
        findings = job(site.spark, site, scope=scope, warehouse=site.warehouse)
        _show_summary(
            findings.groupBy("rule_id", "severity")
            .count()
            .orderBy("rule_id", "severity")
        )


def export(site: Installation, args: Namespace) -> None:
    """Export the past week's summary to a new directory as CSV."""
    daily_report_export(site.spark, site, run_date=args.run_date, folder=args.folder)


def report(site: Installation, args: Namespace) -> None:
    """Run a report and either show its first rows or write the full result."""
    job = registry.REPORTS[args.name]
    scope = Scope(args.date, args.since, args.cluster)
    job_kwargs = registry.build_job_kwargs(job, {"scope": scope}, args.set)
    if scope != FULL_SCOPE and "scope" not in job_kwargs:
        raise ValueError(f"{args.name} cannot be narrowed to a day or a cluster")
    result_df = job(site.spark, site, **job_kwargs)
    if args.output:
        result_df.write.format(args.format).option("header", True).save(args.output)
    else:
        result_df.show(args.rows, truncate=80)


def stream(site: Installation, args: Namespace) -> None:
    """Run a streaming job over the collected tables, resuming from its checkpoint."""
    job = registry.STREAMS[args.name]
    available_kwargs = {
        "state_dir": args.state_dir,
        "pace": TriggerOptions(args.files_per_batch, args.interval),
        "warehouse": site.warehouse,
        "options": site.settings.load,
        "rules": site.settings.files,
    }
    job_kwargs = registry.build_job_kwargs(job, available_kwargs, args.set)
    job(site.spark, args.source or site.collected, **job_kwargs).show(
        args.rows, truncate=80
    )


def _build_load_options(site: Installation, args: Namespace) -> LoadOptions:
    options = site.settings.load
    enabled_flags = {
        name: True for name in ("task_statistics", "task_table") if getattr(args, name)
    }
    return replace(options, extraction=replace(options.extraction, **enabled_flags))


def _finalize_run(result: LoadResult, start_time: float) -> None:
    seconds = time.monotonic() - start_time
    file_count = result.entries.count()
    _show_summary(result.statistics())
    print(f"{file_count} logs in {seconds:.0f} s, {file_count / seconds:.1f} a second")
    result.raise_if_failed()


def _show_summary(summary: DataFrame) -> None:
    """Print an untruncated summary. Intended for a few rows per cluster or rule."""
    summary.show(10_000, truncate=False)
