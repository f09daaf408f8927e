"""Data tests. Each test finds the failures in a DataFrame and passes if there are none."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.day_sets import has_repeated_days
from daybook.operators.sizing import aggregate_high_cardinality
from daybook.operators.skew import split_duplicate_candidates

log = logging.getLogger(__name__)

_MAX_LOGGED_EXAMPLES = 5


class DataTestError(RuntimeError):
    """Raised when a table fails a data test that blocks publishing."""


class DataTest(ABC):
    """Base class for a test on one or more columns of a model."""

    name: str

    def __init__(self, *columns: str):
        self.columns = columns

    def __repr__(self) -> str:
        return f"{self.name}({', '.join(self.columns)})"

    @abstractmethod
    def failures(self, df: DataFrame) -> DataFrame:
        """Return one row per failure."""

    def count_failures(self, df: DataFrame) -> int:
        """Return the number of failures."""
        return self.failures(df).count()

    def _value_counts(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.columns).agg(F.count("*").alias("n_records"))


class NotNull(DataTest):
    """Fails for each row in which the column is null."""

    name = "not_null"

    def __init__(self, column: str):
        super().__init__(column)

    def is_broken(self) -> Column:
        """Return a predicate that is true for failing rows."""
        return F.isnull(self.columns[0])

    def failures(self, df: DataFrame) -> DataFrame:
        return df.where(self.is_broken())


class AcceptedValues(DataTest):
    """Fails for each distinct value outside the accepted set. Nulls are ignored."""

    name = "accepted_values"

    def __init__(self, column: str, accepted: Sequence):
        super().__init__(column)
        self.accepted = accepted

    def failures(self, df: DataFrame) -> DataFrame:
        return self._value_counts(
            df.where(~F.col(self.columns[0]).isin(*self.accepted))
        )


class UniqueCombination(DataTest):
    """Fails for each duplicated combination of values. Nulls compare as equal."""

    name = "unique_combination"

    def failures(self, df: DataFrame) -> DataFrame:
        counts = aggregate_high_cardinality(
            df, self.columns, n_records=(F.sum, F.lit(1))
        )
        return counts.where(F.col("n_records") > 1)

    def count_failures(self, df: DataFrame) -> int:
        candidates_df, _ = split_duplicate_candidates(
            df.select(*self.columns), self.columns
        )
        return super().count_failures(candidates_df)


class Unique(UniqueCombination):
    """Fails for each duplicated value. Nulls are ignored."""

    name = "unique"

    def __init__(self, column: str):
        super().__init__(column)

    def failures(self, df: DataFrame) -> DataFrame:
        return super().failures(df.where(F.isnotnull(self.columns[0])))


class DailyGrain(UniqueCombination):
    """``UniqueCombination`` on a date column plus other keys, optimized for dense daily tables.

    A pre-check compares row counts with day bitmaps per key hash, which shuffles only one narrow
    row per 32 input rows. The exact aggregation runs only if the pre-check finds a duplicate day.
    """

    def count_failures(self, df: DataFrame) -> int:
        date_col, *keys = self.columns
        hashed_df = df.select(date_col, F.xxhash64(F.struct(*keys)).alias("_keys"))
        return (
            super().count_failures(df)
            if has_repeated_days(hashed_df, ["_keys"], date_col)
            else 0
        )


def count_failures(df: DataFrame, tests: Sequence[DataTest]) -> dict[DataTest, int]:
    """Return the failure count for each test. All not-null tests share a single scan."""
    not_null_tests = [test for test in tests if isinstance(test, NotNull)]
    counts = {
        test: test.count_failures(df) for test in tests if test not in not_null_tests
    }
    if not_null_tests:
        null_counts = df.agg(
            *(F.count_if(test.is_broken()) for test in not_null_tests)
        ).first()
        counts |= zip(not_null_tests, null_counts, strict=True)
    return {test: counts[test] for test in tests}


def failed_tests(df: DataFrame, tests: Sequence[DataTest]) -> dict[DataTest, int]:
    """Return the failed tests with their failure counts."""
    return {test: count for test, count in count_failures(df, tests).items() if count}


def blocking_audit(tests: Sequence[DataTest]) -> Callable[[DataFrame], None]:
    """Return an audit that blocks publishing by raising ``DataTestError`` if any test fails."""

    def audit(df: DataFrame) -> None:
        if failed := failed_tests(df, tests):
            raise DataTestError(f"data tests failed: {failed}")

    return audit


def warning_audit(tests: Sequence[DataTest]) -> Callable[[DataFrame], None]:
    """Return an audit that logs failed tests without blocking publishing."""

    def audit(df: DataFrame) -> None:
        for test, count in failed_tests(df, tests).items():
            examples = (
                test.failures(df).select(*test.columns).take(_MAX_LOGGED_EXAMPLES)
            )
            log.warning("%s has %d failure(s), such as %s", test, count, examples)

    return audit
