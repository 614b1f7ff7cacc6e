"""Run the built-in queries as reports on any dataset, with caller-supplied options."""

import inspect
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from longshot import catalog
from longshot.session import run_concurrently
from longshot.settings import DEFAULT_RULES, Bookmaker, OddsSite, Rules, Secrets
from longshot.sources.dataset import Dataset
from longshot.sources.warehouse import Warehouse


class MissingOptionError(ValueError):
    """Raised when a report requires an option that is not set."""


@dataclass(frozen=True)
class ReportOptions:
    """Options that override the example defaults of query parameters with the same names."""

    base_url: str | None = None
    secret: Secrets | None = None
    bookmaker: Bookmaker | None = None
    league_key: str | None = None
    rules: Rules = DEFAULT_RULES
    time_zone: str = "UTC"

    def required(self, name: str):
        """Return an option, or build ``site`` from its three options. Raise if one is unset."""
        if name == "site":
            return OddsSite(*map(self.required, ("base_url", "secret", "bookmaker")))
        if getattr(self, name) is None:
            raise MissingOptionError(name)
        return getattr(self, name)


def run_report(name: str, data: Dataset, options: ReportOptions) -> DataFrame:
    """Run one query. Use ``Warehouse.beside`` to get a dataset with the maintained tables."""
    query = catalog.queries()[name]
    option_names = inspect.signature(query).parameters.keys() & {"site", *vars(options)}
    return query(
        data.spark,
        data,
        **{option: options.required(option) for option in option_names},
    )


def write_reports(
    names: Sequence[str], data: Dataset, folder: str, options: ReportOptions
) -> dict[str, DataFrame]:
    """Overwrite the table ``folder/<name>`` for each report and return the tables as written."""
    if unknown := set(names) - catalog.queries().keys():
        raise ValueError(f"there are no reports called {', '.join(sorted(unknown))}")
    reports = Warehouse(data.spark, folder)

    def write(name: str) -> DataFrame:
        return reports.replace(name, run_report(name, data, options))

    return dict(zip(names, run_concurrently(*(partial(write, name) for name in names))))
