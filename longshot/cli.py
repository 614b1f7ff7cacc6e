"""Run a longshot job or query. Any scheduler can call these commands."""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from functools import cached_property
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession

from longshot import catalog
from longshot.ingest.listings import CRAWL_MODES, HISTORIC
from longshot.plans import (
    daily,
    fixtures,
    leagues,
    naming,
    odds,
    publish,
    reconcile,
    refresh,
    repair,
    replay,
    reports,
    retention,
)
from longshot.plans.schedule import Schedule, run_schedule
from longshot.session import CHECKPOINT_DIR, build_session
from longshot.settings import DEFAULT_RULES, Bookmaker, OddsSite, Rules, Secret
from longshot.sources.dataset import READ_OPTIONS, Dataset
from longshot.sources.jdbc import JdbcStore
from longshot.sources.lookups import write_missing_lookups
from longshot.sources.serving import FolderStore, ServingStore
from longshot.sources.tables import Table
from longshot.sources.versions import DEFAULT_RETENTION
from longshot.sources.warehouse import Warehouse
from longshot.streaming import loads, monitors
from longshot.streaming.landing import Landing

# Secrets come from the environment, which keeps them out of process lists and shell histories.
SITE_PASSWORD = "LONGSHOT_SITE_PASSWORD"
SITE_SALT = "LONGSHOT_SITE_SALT"
NEW_PASSWORD = "LONGSHOT_NEW_SITE_PASSWORD"
NEW_SALT = "LONGSHOT_NEW_SITE_SALT"
JDBC_CREDENTIAL_ENV_VARS = {
    "user": "LONGSHOT_JDBC_USER",
    "password": "LONGSHOT_JDBC_PASSWORD",
}

_MONITORS = {name.replace("_", "-"): name for name in monitors.MONITOR_NAMES}
_OPTION_SOURCES = {
    "secret": f"${SITE_PASSWORD} and ${SITE_SALT}",
    "league_key": "--league",
}


class RunContext:
    """Job dependencies, lazily built and validated from the command-line options."""

    def __init__(self, options: argparse.Namespace):
        self.options = options

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session(
            settings=self.spark_settings
        )

    @property
    def spark_settings(self) -> dict[str, str]:
        return {CHECKPOINT_DIR: self.options.scratch} if self.options.scratch else {}

    @cached_property
    def data(self) -> Dataset:
        return Dataset(self.spark, self.required("data"), self.options.format)

    @cached_property
    def warehouse(self) -> Warehouse:
        seed = self.data if self.options.data else None
        warehouse_dir = self.required("warehouse")
        return Warehouse(
            self.spark,
            warehouse_dir,
            seed,
            self.options.database,
            self.options.retention,
        )

    @cached_property
    def time(self) -> datetime:
        return self.options.run_time or datetime.now(UTC)

    @cached_property
    def rules(self) -> Rules:
        return Rules(self.options.surprise_price, self.options.favourite_gap)

    @cached_property
    def secret(self) -> tuple[Secret, ...]:
        """The primary site secret, then any numbered secrets (_2, _3, ...) and the new one, if set."""
        numbered_vars = ((f"{SITE_PASSWORD}_{n}", f"{SITE_SALT}_{n}") for n in count(2))
        extra_vars = list(
            takewhile(lambda names: names[0] in os.environ, numbered_vars)
        )
        extra_vars += [(NEW_PASSWORD, NEW_SALT)] if NEW_PASSWORD in os.environ else []
        return tuple(
            self.secret_from(*names)
            for names in [(SITE_PASSWORD, SITE_SALT), *extra_vars]
        )

    @cached_property
    def site(self) -> OddsSite:
        return OddsSite(
            self.required("base_url"), self.secret, self.required("bookmaker")
        )

    @cached_property
    def store(self) -> ServingStore | None:
        target = self.options.publish_to
        if target and target.startswith("jdbc:"):
            credentials = {
                key: os.environ[var]
                for key, var in JDBC_CREDENTIAL_ENV_VARS.items()
                if var in os.environ
            }
            return JdbcStore(self.spark, target, credentials)
        return (
            FolderStore(self.spark, target, self.options.retention) if target else None
        )

    @cached_property
    def landing(self) -> Landing:
        return Landing.of(
            self.data, self.options.files_per_batch, self.options.interval
        )

    @cached_property
    def tables(self) -> Dataset:
        """Report inputs: the landed tables, plus the base tables if a warehouse is configured."""
        if not self.options.warehouse:
            return self.data
        landed_data = (
            self.data
            if self.options.data
            else Dataset(self.spark, self.options.warehouse)
        )
        return self.warehouse.beside(landed_data)

    @cached_property
    def report_options(self) -> reports.ReportOptions:
        options = self.options
        secrets = self.secret if SITE_PASSWORD in os.environ else None
        return reports.ReportOptions(
            options.base_url,
            secrets,
            options.bookmaker,
            options.league,
            self.rules,
            options.time_zone,
        )

    def secret_from(self, password_var: str, salt_var: str) -> Secret:
        if password_var not in os.environ or salt_var not in os.environ:
            raise SystemExit(
                f"{self.options.command} needs ${password_var} and ${salt_var}"
            )
        return Secret(os.environ[password_var], os.environ[salt_var])

    def required(self, name: str):
        value = getattr(self.options, name)
        if value is None:
            raise SystemExit(f"{self.options.command} needs --{name.replace('_', '-')}")
        return value


def _init(run: RunContext) -> None:
    """create the lookup tables and the two base tables where they are missing"""
    write_missing_lookups(run.data)
    run.warehouse.fixtures.create()
    run.warehouse.odds.create()


def _daily_run(run: RunContext) -> None:
    """load fixtures and odds, rebuild the facts and publish; resumes a stopped --run-time"""
    time_zone = run.options.time_zone
    daily.daily_run(
        run.data, run.warehouse, run.time, run.site, run.store, time_zone, run.rules
    )


def _run_schedule(run: RunContext) -> None:
    """do the daily runs that are due from --first-day on, with retention, and show the run log"""
    options = run.options
    first_day = run.required("first_day")
    last_day = options.last_day
    if last_day is None:
        last_day = Schedule.last_due(
            datetime.now(UTC), options.at, options.schedule_zone
        )
    run.required("publish_to")
    schedule = Schedule(first_day, last_day, options.at, options.schedule_zone)
    settings = (run.site, options.retention, options.time_zone, run.rules)
    _write_or_show(
        run, run_schedule(run.data, run.warehouse, run.store, schedule, *settings)
    )


def _register_tables(run: RunContext) -> None:
    """give the warehouse's tables their names in the catalog's --database, without copying them"""
    run.required("database")
    print(*naming.name_tables(run.warehouse), sep="\n")


def _profile(run: RunContext) -> None:
    """count the filled and distinct values in each column of the named tables NAME..., or of all"""
    database = run.required("database")
    table_names = naming.name_tables(run.warehouse)
    _write_or_show(
        run, naming.profile_named(run.spark, database, run.options.names or table_names)
    )


def _reconcile(run: RunContext) -> None:
    """report where the serving store differs from the base tables, and --repair it"""
    run.required("publish_to")
    repaired_at = run.time if run.options.repair else None
    _write_or_show(run, reconcile.reconcile(run.warehouse, run.store, repaired_at))


def _repair_matches(run: RunContext) -> None:
    """rebuild the table of one trusted row per match, and quarantine the other odds records"""
    repair.repair_matches(run.data.team_aliases, run.warehouse, run.rules)


def _load_fixtures(run: RunContext) -> None:
    """upsert the landed feed responses into the fixtures table"""
    fixtures.load_fixtures(run.data, run.warehouse, run.time, run.options.time_zone)


def _reapply_aliases(run: RunContext) -> None:
    """apply today's team aliases to the stored fixtures"""
    fixtures.reapply_aliases(run.data.team_aliases, run.warehouse)


def _load_odds(run: RunContext) -> None:
    """upsert the landed pages and payloads, or those of one --mode, into the odds table"""
    odds.load_odds(run.data, run.warehouse, run.time, run.site, run.options.mode)


def _run_league(run: RunContext) -> None:
    """load and publish the odds of one --league; several of these may run at once"""
    league_keys = [run.required("league")]
    leagues.run_leagues(
        run.data, run.warehouse, run.time, run.site, run.store, run.time, league_keys
    )


def _run_leagues(run: RunContext) -> None:
    """load and publish the odds of the leagues NAME..., or of all, side by side"""
    league_keys = run.options.names or None
    leagues.run_leagues(
        run.data, run.warehouse, run.time, run.site, run.store, run.time, league_keys
    )


def _replay_quarantine(run: RunContext) -> None:
    """retry the quarantined payloads with the site's new secret and update what they change"""
    new_secret = run.secret_from(NEW_PASSWORD, NEW_SALT)
    recovered_count = replay.replay_quarantine(
        run.data, run.warehouse, run.time, run.site, [new_secret]
    )
    print(f"recovered {recovered_count} payloads")


def _backfill(run: RunContext) -> None:
    """load past seasons from their archive pages and report what each gained"""
    mode = run.options.mode or HISTORIC
    _write_or_show(
        run, odds.backfill(run.data, run.warehouse, run.time, run.site, mode)
    )


def _upsert_odds(run: RunContext) -> None:
    """upsert the landed batches of odds records, plainly or --guarded"""
    upsert = odds.upsert_batches_guarded if run.options.guarded else odds.upsert_batches
    upsert(run.data.odds_batches, run.warehouse)


def _refresh_facts(run: RunContext) -> None:
    """rebuild the three staging and three fact tables and report what was written"""
    _write_or_show(
        run, refresh.refresh_report(refresh.refresh_facts(run.warehouse, run.rules))
    )


def _publish(run: RunContext) -> None:
    """publish NAME (fixtures, latest-fixtures, odds or facts), or what daily-run does"""
    warehouse = run.warehouse
    store = run.store
    run_time = run.time
    league_key = run.options.league
    jobs = {
        None: lambda: daily.publish_all(warehouse, store, run_time),
        "fixtures": lambda: publish.publish_fixtures(
            warehouse.fixtures.read(), store, run_time
        ),
        "latest-fixtures": lambda: publish.publish_latest_fixtures(
            warehouse.fixtures.read(), store, run_time
        ),
        "odds": lambda: publish.publish_odds(
            publish.of_leagues(warehouse.odds.read(), run.data.leagues, league_key),
            store,
            run_time,
        ),
        "facts": lambda: publish.publish_facts(refresh.read_facts(warehouse), store),
    }
    _resolve_choice(run, jobs)()


def _stream(run: RunContext) -> None:
    """run the streaming job NAME until it has caught up, or at every --interval"""
    landing, warehouse = run.landing, run.warehouse
    jobs = {
        "load-fixtures": lambda: loads.load_fixtures(
            landing, run.data.team_aliases, warehouse, run.options.time_zone
        ),
        "upsert-odds": lambda: loads.upsert_odds(landing, warehouse),
        "extract-odds": lambda: loads.extract_odds(landing, warehouse, run.site),
        "round-totals": lambda: loads.keep_round_totals(landing, warehouse, run.rules),
        "decode-health": lambda: monitors.monitor_decode_health(
            landing, warehouse, run.secret
        ),
        "price-alerts": lambda: monitors.watch_prices(landing, warehouse),
        "capture-visits": lambda: monitors.watch_visits(landing, warehouse),
        "uncaptured-links": lambda: monitors.monitor_uncaptured_links(
            landing, warehouse, run.required("base_url")
        ),
    }
    _resolve_choice(run, jobs)().awaitTermination()
    if run.options.names[0] in _MONITORS:
        _monitor(run)


def _monitor(run: RunContext) -> None:
    """show what the streaming monitor NAME has found, also while it runs"""
    _write_or_show(
        run,
        monitors.read_monitor_results(run.warehouse, _resolve_choice(run, _MONITORS)),
    )


def _query(run: RunContext) -> None:
    """run the ready-made query NAME on --data, or on the base tables of a --warehouse"""
    name = _resolve_choice(run, {name: name for name in catalog.queries()})
    _write_or_show(run, reports.run_report(name, run.tables, run.report_options))


def _report(run: RunContext) -> None:
    """as query, but replace a table per NAME... in --output or the warehouse's reports"""
    if not run.options.names or set(run.options.names) - catalog.queries().keys():
        raise SystemExit("report takes one or more of the names that list shows")
    output_dir = run.options.output or run.warehouse.path("reports")
    reports.write_reports(run.options.names, run.tables, output_dir, run.report_options)


def _superseded(run: RunContext) -> None:
    """print the folders past their --retention: of the tables NAME..., or of warehouse and store"""
    retention_period = run.options.retention
    table_dirs = run.options.names
    paths = [
        path
        for table_dir in table_dirs
        for path in Table(run.spark, table_dir).superseded(retention_period)
    ]
    if not table_dirs:
        paths = retention.apply_retention(
            run.warehouse, run.store, retention_period
        ).expired
    for path in paths:
        print(path)


def _list(run: RunContext) -> None:
    """list the ready-made queries"""
    for name, query in catalog.queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


COMMANDS = {
    "init": _init,
    "daily-run": _daily_run,
    "run-schedule": _run_schedule,
    "load-fixtures": _load_fixtures,
    "reapply-aliases": _reapply_aliases,
    "load-odds": _load_odds,
    "run-league": _run_league,
    "run-leagues": _run_leagues,
    "replay-quarantine": _replay_quarantine,
    "backfill": _backfill,
    "upsert-odds": _upsert_odds,
    "refresh-facts": _refresh_facts,
    "repair-matches": _repair_matches,
    "publish": _publish,
    "reconcile": _reconcile,
    "name-tables": _register_tables,
    "profile": _profile,
    "stream": _stream,
    "monitor": _monitor,
    "query": _query,
    "report": _report,
    "superseded": _superseded,
    "list": _list,
}


def _resolve_choice(run: RunContext, choices: dict):
    name = " ".join(run.options.names) or None
    if name not in choices:
        valid_names = ", ".join(filter(None, choices))
        raise SystemExit(
            f"{run.options.command} takes one of these names: {valid_names}"
        )
    return choices[name]


def _write_or_show(run: RunContext, result_df: DataFrame) -> None:
    if run.options.output:
        result_df.write.parquet(run.options.output)
    else:
        result_df.show(truncate=40)


def _parse_bookmaker(text: str) -> Bookmaker:
    bookmaker_id, _, name = text.partition("=")
    if not bookmaker_id or not name:
        raise argparse.ArgumentTypeError("expected ID=NAME")
    return Bookmaker(bookmaker_id, name)


def _parse_hours(text: str) -> timedelta:
    if not float(text) >= 0:
        raise argparse.ArgumentTypeError("expected zero or more hours")
    return timedelta(hours=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="longshot",
        description=__doc__,
        epilog="commands:\n"
        + "\n".join(
            f"  {name:19}{handler.__doc__}" for name, handler in COMMANDS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "command", choices=COMMANDS, metavar="COMMAND", help="see below"
    )
    parser.add_argument("names", nargs="*", metavar="NAME", help="as the command says")

    add = parser.add_argument_group("locations").add_argument
    add("--data", help="folder of the lookup and landed tables")
    add("--format", choices=READ_OPTIONS, default="parquet", help="of the input tables")
    add("--warehouse", help="folder of the tables that the jobs maintain")
    add(
        "--database",
        help="where Spark's catalog names those tables; without it nowhere",
    )
    add("--scratch", help=f"shared folder for intermediate data ({CHECKPOINT_DIR})")
    add("--publish-to", help="JDBC URL or folder; without it nothing is published")
    add(
        "--output",
        help="new folder for the whole result; without it the first rows are shown",
    )

    add = parser.add_argument_group("loading").add_argument
    add(
        "--run-time",
        type=datetime.fromisoformat,
        help="stamps rows and names the run (now)",
    )
    add("--time-zone", default="UTC", help="zone of kick-off times and weekdays (UTC)")
    add("--base-url", help="what precedes the links on the odds site's pages")
    add(
        "--bookmaker",
        type=_parse_bookmaker,
        metavar="ID=NAME",
        help="whose prices to load",
    )
    add("--league", help="a key of the leagues table")
    add("--mode", choices=CRAWL_MODES, help="load only the pages of this crawl mode")
    add(
        "--guarded",
        action="store_true",
        help="keep good prices and scores over missing ones",
    )

    add = parser.add_argument_group("upkeep").add_argument
    add("--first-day", type=date.fromisoformat, help="of the schedule")
    add(
        "--last-day",
        type=date.fromisoformat,
        help="of the schedule (the last one due by now)",
    )
    add(
        "--at",
        type=time.fromisoformat,
        default=Schedule.at,
        help="when a run is due (02:00)",
    )
    add(
        "--schedule-zone", default=Schedule.zone, help="zone of that time (%(default)s)"
    )
    add(
        "--retention",
        type=_parse_hours,
        default=DEFAULT_RETENTION,
        help="hours to keep old copies (6)",
    )
    add("--repair", action="store_true", help="let reconcile change the serving store")

    add = parser.add_argument_group("thresholds").add_argument
    add("--surprise-price", type=float, default=DEFAULT_RULES.surprise_price)
    add("--favourite-gap", type=float, default=DEFAULT_RULES.favourite_gap)

    add = parser.add_argument_group("streaming").add_argument
    add("--interval", help="keep running with a batch this often, such as '5 minutes'")
    add("--files-per-batch", type=int, help="most files of a table in one batch (all)")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command. ``argv`` defaults to ``sys.argv[1:]``."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("longshot").setLevel(logging.INFO)
    options = _build_parser().parse_intermixed_args(argv)
    try:
        COMMANDS[options.command](RunContext(options))
    except reports.MissingOptionError as exc:
        source = _OPTION_SOURCES.get(str(exc), f"--{exc}".replace("_", "-"))
        raise SystemExit(f"{options.command} needs {source} for that") from None
