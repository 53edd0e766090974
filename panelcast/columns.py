"""Table keys and column groups."""

SERIES_KEYS = ["store", "dept"]
SERIES_WEEK_KEYS = [*SERIES_KEYS, "week_date"]
STORE_WEEK_KEYS = ["store", "week_date"]

# Columns needed to evaluate predictions: actual sales (y) and the holiday flag that determines the row weight.
SCORING_COLUMNS = [*SERIES_WEEK_KEYS, "y", "is_holiday"]

STORE_ATTRIBUTES = ["store_type", "store_size"]
MARKDOWNS = ["markdown1", "markdown2", "markdown3", "markdown4", "markdown5"]
ECONOMIC_INDICES = ["cpi", "unemployment"]
COVARIATES = ["temperature", "fuel_price", *MARKDOWNS, *ECONOMIC_INDICES]

# Covariates that drift over the years. Trees cannot extrapolate levels, so they use the deltas instead.
DRIFTING_COVARIATES = ["fuel_price", *ECONOMIC_INDICES]
DELTAS = [f"{name}_delta" for name in DRIFTING_COVARIATES]

# Input features for the tree models, in feature vector order.
NUMERIC_FEATURES = [
    *SERIES_KEYS,
    "temperature",
    *DELTAS,
    *MARKDOWNS,
    "store_size",
    "iso_week",
    "is_black_friday",
    "pre_christmas",
    "is_holiday",
]
TREE_FEATURES = [*NUMERIC_FEATURES, "store_type"]

# Historical covariates available to the sequence models in addition to sales.
PAST_COVARIATES = [
    "temperature",
    "fuel_price",
    *ECONOMIC_INDICES,
    *MARKDOWNS,
    "has_markdown",
]
