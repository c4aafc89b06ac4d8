"""Build search periods and requests for news feeds."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townwire.functions.dates import parse_created_at, utc_day
from townwire.functions.text import ColumnOrName

# Query parameters that select the Portuguese edition of a feed.
FEED_LOCALE = "&hl=pt-PT&gl=PT&ceid=PT:pt"


def _period_struct(mode: str, start: Column, end: Column) -> Column:
    return F.struct(
        F.lit(mode).alias("mode"), start.alias("period_start"), end.alias("period_end")
    )


@dataclass(frozen=True)
class SearchCalendar:
    """One ``recent`` period up to ``as_of`` and monthly ``backfill`` periods from ``history_start``.

    Both ends of a period are inclusive.
    """

    as_of: date
    history_start: date = date(2025, 1, 1)
    recent_days: int = 7

    def __post_init__(self):
        if self.history_start > self.as_of:
            raise ValueError("The history cannot start after the as-of date.")

    @property
    def recent_start(self) -> date:
        return self.as_of - timedelta(days=self.recent_days)

    def recent(self) -> Column:
        return _period_struct("recent", F.lit(self.recent_start), F.lit(self.as_of))

    def month_of(self, day: Column) -> Column:
        start = F.greatest(F.trunc(day, "month"), F.lit(self.history_start))
        return _period_struct(
            "backfill", start, F.least(F.last_day(day), F.lit(self.as_of))
        )

    def periods(self) -> Column:
        """Return all periods as an array."""
        first_month = F.lit(self.history_start.replace(day=1))
        months = F.sequence(first_month, F.lit(self.as_of), F.expr("INTERVAL 1 MONTH"))
        return F.array_prepend(F.transform(months, self.month_of), self.recent())

    def periods_of(self, day: Column) -> Column:
        """Return an array of the periods containing ``day``, computed without a range join."""
        recent = F.when(day.between(self.recent_start, self.as_of), self.recent())
        month = F.when(day.between(self.history_start, self.as_of), self.month_of(day))
        return F.array_compact(F.array(recent, month))


def build_search_periods(spark: SparkSession, calendar: SearchCalendar) -> DataFrame:
    """Return one row per period with ``mode``, ``period_start`` and ``period_end``."""
    return spark.range(1, numPartitions=1).select(F.inline(calendar.periods()))


def assign_periods(posts: DataFrame, calendar: SearchCalendar) -> DataFrame:
    """Add ``created_day`` and explode each post to one row per period containing that day."""
    dated_posts = posts.withColumn(
        "created_day", utc_day(parse_created_at("created_at"))
    )
    return dated_posts.select("*", F.inline(calendar.periods_of(F.col("created_day"))))


def build_search_url(
    base_url: str, term: ColumnOrName, start: ColumnOrName, end: ColumnOrName
) -> Column:
    """Build the feed URL for a search term and period. Only spaces are escaped."""
    query = F.concat(term, F.lit(" after:"), start, F.lit(" before:"), end)
    return F.concat(
        F.lit(base_url), F.replace(query, F.lit(" "), F.lit("+")), F.lit(FEED_LOCALE)
    )


def plan_feed_requests(
    watchlist: DataFrame, calendar: SearchCalendar, base_url: str
) -> DataFrame:
    """Return one feed URL per distinct ``municipality`` and period."""
    requests = (
        watchlist.select("municipality")
        .distinct()
        .select("*", F.inline(calendar.periods()))
    )
    url = build_search_url(
        base_url, F.lower("municipality"), "period_start", "period_end"
    )
    return requests.withColumn("url", url)
