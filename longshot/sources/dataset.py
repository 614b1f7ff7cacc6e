"""Readers for the input tables: lookups, landed responses and the initial stored state."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.functions.numbers import parse_score
from longshot.functions.times import timestamp_literal
from longshot.operators.reshape import with_computed
from longshot.schemas import INPUT_TABLES, LANDED_AT, SCORES
from longshot.sources.files import Folder

# Options per supported format. Without FAILFAST, a malformed JSON line becomes a row of nulls.
READ_OPTIONS = {"parquet": {}, "json": {"mode": "FAILFAST"}}


@dataclass(frozen=True)
class Dataset:
    """A directory with one ``<table>.<file_format>`` file or subdirectory per input table.

    Each table is read on demand with its declared schema.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    landed_before: datetime | None = None

    @staticmethod
    def of(spark: SparkSession, source: "Source") -> "Dataset":
        """Return ``source`` if it is a Dataset, or wrap it as a directory of Parquet tables."""
        return source if isinstance(source, Dataset) else Dataset(spark, source)

    def before(self, cutoff: datetime) -> "Dataset":
        """Return a copy that excludes rows fetched at or after ``cutoff``."""
        return replace(self, landed_before=cutoff)

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder.rstrip('/')}/{name}.{self.file_format}"

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return Folder(self.spark, self.path(name)).has()

    def table(self, name: str) -> DataFrame:
        """Read a table as stored, applying any ``landed_before`` cutoff to landing tables."""
        df = self.spark.read.load(
            self.path(name),
            self.file_format,
            INPUT_TABLES[name],
            **READ_OPTIONS[self.file_format],
        )
        if self.landed_before is None or name not in LANDED_AT:
            return df
        return df.where(F.col(LANDED_AT[name]) < timestamp_literal(self.landed_before))

    @property
    def leagues(self) -> DataFrame:
        """The leagues to load, with their names in both sources."""
        return self.table("leagues")

    @property
    def bookmakers(self) -> DataFrame:
        """Bookmaker names by id."""
        return self.table("bookmakers")

    @property
    def team_aliases(self) -> DataFrame:
        """Mapping from fixture feed team names to odds site names, where they differ."""
        return self.table("team_aliases")

    @property
    def fixtures(self) -> DataFrame:
        """Stored fixtures."""
        return self.table("fixtures")

    @property
    def odds(self) -> DataFrame:
        """Stored odds with scores parsed so they compare numerically, not lexicographically."""
        scores = {name: parse_score(F.col(name)) for name in SCORES}
        return with_computed(self.table("historical_odds"), **scores)

    @property
    def odds_without_scores(self) -> DataFrame:
        """Stored odds without scores, to avoid reading and parsing them when they are unused."""
        return self.table("historical_odds").drop(*SCORES)

    @property
    def fixture_responses(self) -> DataFrame:
        """Landed responses from the fixture feed."""
        return _repartition_small_scan(self.table("fixture_responses"))

    @property
    def listing_pages(self) -> DataFrame:
        """Landed match listing pages from the odds site."""
        return _repartition_small_scan(self.table("listing_pages"))

    @property
    def payloads(self) -> DataFrame:
        """Landed responses captured on match pages."""
        return self.table("payloads")

    @property
    def odds_batches(self) -> DataFrame:
        """Landed odds records that are extracted but not yet cleaned."""
        return self.table("odds_batches")


# Input to the built-in queries: a Dataset or a directory path.
Source = Dataset | str


def _repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has at most half as many partitions as cores.

    JSON and HTML compress so well that a file too small to split can still be slow to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )
