"""Business constants shared by several jobs."""

# The low-cost airlines in scope. The names are a fallback for when no carriers table is provided.
LOW_COST_CARRIER_NAMES = {
    "WN": "Southwest Airlines",
    "NK": "Spirit Airlines",
    "F9": "Frontier Airlines",
    "G4": "Allegiant Air",
}
LOW_COST_CARRIERS = tuple(LOW_COST_CARRIER_NAMES)

# Minimum arrival delay that entitles a passenger to compensation.
ELIGIBLE_DELAY_MINUTES = 180

# Delays outside this range, six hours early to one day late, are recording errors.
PLAUSIBLE_DELAY_MINUTES = (-360, 1440)

# Aircraft ages are measured against a fixed year to keep features reproducible across runs.
RUN_YEAR = 2027

# Routes with fewer scored flights have too small a sample to report on.
MIN_ROUTE_FLIGHTS = 10

# A score at or above this flags a flight, unless a tuned threshold is given.
DEFAULT_THRESHOLD = 0.5

SEED = 42

# The binary (0/1) label column that the models predict.
LABEL = "is_eligible"

TRAIN, VAL, TEST = "train", "val", "test"
SPLITS = (TRAIN, VAL, TEST)
