"""Flight delay compensation and the expected value of buying a ticket to claim it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimwing.config import ELIGIBLE_DELAY_MINUTES

# Lower bounds of the medium- and long-haul distance bands, followed by the compensation and typical low-cost
# ticket price for the short-, medium- and long-haul bands.
MEDIUM_HAUL_KM, LONG_HAUL_KM = 1500, 3500
COMPENSATION_EUR = (250, 400, 600)
TICKET_PRICE_EUR = (35.0, 55.0, 90.0)

# Default per-trip assumptions.
TRANSPORT_EUR = 25.0
HOURLY_WAGE_EUR = 8.87
HOURS_INVESTED = 8.0
P_CLAIM_DENIED = 0.30


def is_eligible(delay_minutes: Column) -> Column:
    """Return whether an arrival delay qualifies for compensation, or null if the delay is null."""
    return delay_minutes >= ELIGIBLE_DELAY_MINUTES


def compensation_for(distance_km: Column) -> Column:
    """Return the compensation in euros, or null if the distance is null, NaN or negative."""
    return _amount_by_distance_band(distance_km, COMPENSATION_EUR)


def ticket_price_for(distance_km: Column) -> Column:
    """Return the typical ticket price in euros, or null if the distance is null, NaN or negative."""
    return _amount_by_distance_band(distance_km, TICKET_PRICE_EUR)


def _amount_by_distance_band(
    distance_km: Column, amounts: tuple[float, float, float]
) -> Column:
    short_haul, medium_haul, long_haul = amounts
    return (
        F.when((distance_km < 0) | F.isnan(distance_km), None)
        .when(distance_km < MEDIUM_HAUL_KM, short_haul)
        .when(distance_km < LONG_HAUL_KM, medium_haul)
        .when(distance_km.isNotNull(), long_haul)
    )


@dataclass(frozen=True, eq=False)
class CostAssumptions:
    """Trip costs excluding the ticket, and the rate at which carriers deny valid claims."""

    transport: Column | float = TRANSPORT_EUR
    wage: Column | float = HOURLY_WAGE_EUR
    hours: Column | float = HOURS_INVESTED
    p_denied: Column | float = P_CLAIM_DENIED

    def __post_init__(self) -> None:
        if not isinstance(self.p_denied, Column) and not 0 <= self.p_denied <= 1:
            raise ValueError(
                f"The share of denied claims must be between 0 and 1, unlike {self.p_denied}."
            )

    def trip(
        self, p_delay: Column, compensation: Column, ticket: Column
    ) -> TripEconomics:
        """Build a `TripEconomics` from these assumptions."""
        return TripEconomics(
            p_delay,
            compensation,
            ticket,
            self.transport,
            self.wage,
            self.hours,
            self.p_denied,
        )


DEFAULT_ASSUMPTIONS = CostAssumptions()


@dataclass(frozen=True, eq=False)
class TripEconomics:
    """Expected value model for a trip taken to claim compensation. All metrics are unrounded column expressions."""

    p_delay: Column
    compensation: Column
    ticket: Column
    transport: Column | float = TRANSPORT_EUR
    wage: Column | float = HOURLY_WAGE_EUR
    hours: Column | float = HOURS_INVESTED
    p_denied: Column | float = P_CLAIM_DENIED

    @classmethod
    def standard(
        cls,
        p_delay: Column,
        distance_km: Column,
        assumptions: CostAssumptions = DEFAULT_ASSUMPTIONS,
    ) -> TripEconomics:
        """Build a trip using the compensation and typical ticket price for its distance band."""
        return assumptions.trip(
            p_delay, compensation_for(distance_km), ticket_price_for(distance_km)
        )

    @property
    def income(self) -> Column:
        """The expected compensation, given the delay probability and the claim denial rate."""
        return self.p_delay * self.compensation * (1 - self.p_denied)

    @property
    def cost(self) -> Column:
        """The total cost of the ticket, airport transport and the traveller's time."""
        return self.ticket + self.transport + self.wage * self.hours

    @property
    def value(self) -> Column:
        """The expected value: income minus cost."""
        return self.income - self.cost

    @property
    def max_ticket(self) -> Column:
        """The ticket price at which the expected value is zero."""
        return self.income - (self.transport + self.wage * self.hours)

    @property
    def breakeven_p(self) -> Column:
        """The break-even delay probability. It is above 1 or infinite if the trip cannot break even."""
        payout = self.compensation * (1 - self.p_denied)
        return F.when(payout <= 0, float("inf")).otherwise(
            F.try_divide(self.cost, payout)
        )
