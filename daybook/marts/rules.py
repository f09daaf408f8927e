"""The classic and exact business rules for building the fact table."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.times import utc_date
from daybook.settings import AS_OF, CALENDAR_START


@dataclass(frozen=True)
class FactRules:
    """The date range and counting rules of the fact table.

    The *classic* rules are the default because existing reports depend on them:

    - the calendar ends the day before ``as_of``, and an account with no days in the calendar
      gets one row with a null date;
    - daily counts are multiplied by the account's closure and reopen counts to date (join fan-out);
    - "the last 7 days" covers eight days: the current day and the seven before it;
    - an account is active if it has any non-null count in that window, even 0.

    With ``exact``, the calendar includes ``as_of``, there are no null dates, counts are raw sums,
    the rolling window is seven days, and an account is active only if its rolling sum is positive.
    ``rolling_days`` overrides the window length under either set of rules.
    """

    as_of: date = AS_OF
    start: date = CALENDAR_START
    exact: bool = False
    rolling_days: int | None = None

    def __post_init__(self):
        if self.rolling_days is not None and self.rolling_days < 1:
            raise ValueError(
                f"rolling_days must be at least 1, not {self.rolling_days}"
            )

    @property
    def last_day(self) -> date:
        """The last day of the calendar."""
        return self.as_of if self.exact else self.as_of - timedelta(days=1)

    @property
    def span_days(self) -> int:
        """The rolling window length in days, including the current day."""
        return self.rolling_days or (7 if self.exact else 8)

    @property
    def last_span_start(self) -> date:
        """The first day of the rolling window that ends on ``last_day``."""
        return self.last_day - timedelta(days=self.span_days - 1)

    def first_day(self, created_at: str = "created_at") -> Column:
        """Return an account's first day in the calendar, or null if it has none."""
        first_date = F.greatest(utc_date(created_at), F.lit(self.start))
        return F.when(
            F.isnotnull(created_at) & (first_date <= F.lit(self.last_day)), first_date
        )

    def to_notes(self) -> dict:
        """Serialize the rules as table metadata so that later jobs can apply the same rules."""
        return {
            "as_of": self.as_of.isoformat(),
            "start": self.start.isoformat(),
            "exact": self.exact,
            "rolling_days": self.rolling_days,
        }

    @classmethod
    def from_notes(cls, metadata: dict) -> "FactRules":
        """Deserialize the rules from a stored table's metadata."""
        as_of = date.fromisoformat(metadata["as_of"])
        start = date.fromisoformat(metadata["start"])
        return cls(as_of, start, metadata["exact"], metadata["rolling_days"])
