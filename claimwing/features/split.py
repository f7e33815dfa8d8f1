"""Train/validation/test splitting and class balance statistics."""

from __future__ import annotations

import logging
import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwing.config import LABEL, SEED, SPLITS, TEST, TRAIN, VAL
from claimwing.functions.numeric import percent, round_half_even
from claimwing.operators.frames import collect_bounded
from claimwing.operators.sampling import assign_stratified_split

logger = logging.getLogger(__name__)

_TOLERANCE = 1e-9
_YEARS_IN_CALENDAR = 10_000


@dataclass(frozen=True)
class SplitFractions:
    """Train, validation and test fractions, which must sum to 1."""

    train: float = 0.70
    val: float = 0.15
    test: float = 0.15

    def __post_init__(self) -> None:
        fractions = (self.train, self.val, self.test)
        if min(fractions) < 0 or not math.isclose(
            sum(fractions), 1, abs_tol=_TOLERANCE
        ):
            raise ValueError(
                f"Split shares must not be negative and must sum to 1, unlike {fractions}."
            )


DEFAULT_SPLIT_FRACTIONS = SplitFractions()


def in_split(*splits: str) -> Column:
    """Return whether a row belongs to one of `splits`."""
    return F.col("split").isin(*splits)


def split_stratified(
    flights: DataFrame,
    fractions: SplitFractions = DEFAULT_SPLIT_FRACTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Add a random `split` column stratified by label. `flights` is scanned three times, so persist it first."""
    return flights.withColumn(
        "split",
        assign_stratified_split(
            flights, "record_id", LABEL, 2, asdict(fractions), seed
        ),
    )


def count_flights_by_year(flights: DataFrame) -> dict[int | None, int]:
    """Count flights by year, with null years under the key `None`."""
    return dict(
        collect_bounded(flights.groupBy("year").count(), _YEARS_IN_CALENDAR, "years")
    )


def split_by_year(
    flights: DataFrame,
    fractions: SplitFractions = DEFAULT_SPLIT_FRACTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Add a chronological `split` column, so that models train on the earliest years and are evaluated on later ones.

    Flights with a null year are dropped. Falls back to a stratified random split if the data spans a single year
    or has no `year` column.
    """
    if "year" not in flights.columns:
        return split_stratified(flights, fractions, seed)
    counts_by_year = count_flights_by_year(flights)
    logger.info(
        "%d flights are left out for lack of a year.", counts_by_year.pop(None, 0)
    )
    dated_flights = flights.filter(F.col("year").isNotNull())
    years = sorted(counts_by_year)
    if len(years) == 1:
        return split_stratified(dated_flights, fractions, seed)

    def in_earliest_years(fraction: float) -> Column:
        return F.col("year").isin(
            years[: math.floor(len(years) * fraction + _TOLERANCE)]
        )

    split = (
        F.when(in_earliest_years(fractions.train), TRAIN)
        .when(in_earliest_years(fractions.train + fractions.val), VAL)
        .otherwise(TEST)
    )
    return dated_flights.withColumn("split", split)


def compute_split_statistics(flights: DataFrame) -> DataFrame:
    """Return the row count and positive rate of each split, including empty splits."""
    counts = [
        F.struct(
            F.lit(split).alias("split"),
            F.count_if(in_split(split)).alias("n_samples"),
            F.count_if(in_split(split) & (F.col(LABEL) == 1)).alias("n_positive"),
        )
        for split in SPLITS
    ]
    stats = flights.agg(F.array(*counts).alias("sets")).select(F.inline("sets"))
    return stats.withColumn(
        "positive_rate_pct",
        round_half_even(percent(F.col("n_positive"), F.col("n_samples")), 4),
    )


def class_weights(train_df: DataFrame) -> DataFrame:
    """Return one row with the class counts, the negative-to-positive ratio weight and the balanced class weights."""
    n_positive = F.count_if(F.col(LABEL) == 1)
    n_negative = F.count_if(F.col(LABEL) == 0)
    return train_df.agg(
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        F.coalesce(F.try_divide(n_negative, n_positive), F.lit(1.0)).alias(
            "positive_ratio_weight"
        ),
        F.try_divide(F.count("*"), 2 * n_positive).alias("balanced_positive_weight"),
        F.try_divide(F.count("*"), 2 * n_negative).alias("balanced_negative_weight"),
    )
