"""Reporting period and store setup shared by the predefined queries."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import SparkSession

from logferry.sources.store import Step, Store
from logferry.sources.tables import Source, Tables

# Default reporting period. A fixed reference time keeps the queries reproducible.
FIRST_DAY = date(2023, 12, 7)
LAST_DAY = date(2024, 1, 31)
AS_OF = datetime(2024, 2, 1)
DEFAULT_TEST_CUTOFF = datetime(
    2024, 1, 18
)  # Models train on earlier data and are tested on the rest.
PERIOD_DAYS, TEST_DAYS = 56, 14


def get_date_range_args(now: datetime, n_days: int = PERIOD_DAYS) -> dict[str, date]:
    """Return the query keyword arguments for the `n_days` full days before `now`."""
    midnight = datetime.combine(now.date(), time())
    return {
        "now": now,
        "first_day": now.date() - timedelta(n_days),
        "last_day": now.date() - timedelta(1),
        "cutoff": midnight - timedelta(TEST_DAYS),
    }


def init_job(
    spark: SparkSession, source: Source, out: str | None = None
) -> tuple[Tables, Step]:
    """Return the source tables and the first step of the store at `out` or a new scratch store."""
    store = Store(spark, out) if out else Store.scratch(spark, "job")
    return Tables.of(spark, source), store.step(0)
