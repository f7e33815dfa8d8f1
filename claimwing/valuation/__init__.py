"""Expected value of buying a ticket to claim compensation, per flight, route and what-if scenario."""
