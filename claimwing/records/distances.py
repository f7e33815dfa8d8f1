"""Great-circle distances from airport coordinates, and data quality checks on reported airports and mileage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwing.functions.claims import COMPENSATION_EUR, compensation_for
from claimwing.functions.geo import great_circle_km, miles_to_km
from claimwing.functions.numeric import finite_or_null
from claimwing.operators.lookup import Lookup
from claimwing.operators.ordered import number_rows
from claimwing.session import materialize

ROLES = ("origin", "destination")


def with_great_circle_km(
    flights: DataFrame, airports: DataFrame, output_col: str, *, spread_by: Column | str
) -> DataFrame:
    """Add the distance between `origin` and `destination`; null if either has no coordinates in the lookup table.

    `spread_by` is used to salt the rows of skewed airport keys; see `Lookup.attach`.
    """
    coordinates = Lookup.measure(materialize(_select_coordinates(airports).dropna()))
    joined_df, coordinate_cols = flights, []
    for role in ROLES:
        role_cols = [f"_{role}_latitude", f"_{role}_longitude"]
        joined_df = coordinates.renamed(role, *role_cols).attach(
            joined_df, [role], spread_by=spread_by
        )
        coordinate_cols += role_cols
    return joined_df.withColumn(
        output_col, great_circle_km(*map(F.col, coordinate_cols))
    ).drop(*coordinate_cols)


def find_unmatched_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return origin and destination codes with no coordinates in the lookup, with the reason and record count."""
    airport_codes = flights.unpivot([], list(ROLES), "role", "code").filter(
        F.col("code").isNotNull()
    )
    counts = airport_codes.groupBy("role", "code").agg(F.count("*").alias("n_flights"))
    reason = F.when(F.col("iata").isNull(), "unlisted").otherwise("no_coordinates")
    unmatched_df = (
        counts.join(
            _select_coordinates(airports), F.col("code") == F.col("iata"), "left"
        )
        .filter(F.col("latitude").isNull() | F.col("longitude").isNull())
        .select("role", "code", reason.alias("reason"), "n_flights")
    )
    return number_rows(unmatched_df, ["role"], ["code"], "rank_no").withColumn(
        "rank_no", F.col("rank_no").cast("int")
    )


def compare_reported_distances(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compare each airport pair's reported mileage with its great-circle distance.

    Flights are pre-aggregated by pair and reported compensation band, so coordinates are looked up once per pair.
    """
    miles = F.col("distance_miles")
    km = miles_to_km(miles)
    band_counts = F.array(
        *[F.count_if(compensation_for(km) == amount) for amount in COMPENSATION_EUR]
    )
    airport_pairs = (
        flights.filter((miles >= 0) & (miles < float("inf")))
        .dropna(subset=ROLES)
        .groupBy(*ROLES)
        .agg(
            F.count("*").alias("n_flights"),
            F.min(km).alias("min_reported_km"),
            F.max(km).alias("max_reported_km"),
            F.map_from_arrays(F.lit(list(COMPENSATION_EUR)), band_counts).alias(
                "n_per_band"
            ),
        )
    )
    pair_distances = with_great_circle_km(
        airport_pairs, airports, "great_circle_km", spread_by=F.struct(*ROLES)
    )
    band = compensation_for(F.col("great_circle_km"))
    return (
        pair_distances.dropna(subset=["great_circle_km"])
        .withColumns(
            {
                "compensation_eur": band,
                "n_band_mismatch": F.col("n_flights") - F.col("n_per_band")[band],
            }
        )
        .drop("n_per_band")
    )


def _select_coordinates(airports: DataFrame) -> DataFrame:
    return airports.select(
        "iata",
        *[
            finite_or_null(F.col(name)).alias(name)
            for name in ("latitude", "longitude")
        ],
    )
