"""Default dates and sizes for jobs."""

from datetime import date

# Rows before a cutoff are used for training; rows on or after it are used for validation.
CUTOFF = date(2012, 1, 1)
LATE_CUTOFF = date(2012, 4, 1)

SEASON_WEEKS = 52
INPUT_WEEKS = 52
HORIZON = 43
SEED = 42
PREVIEW_ROWS = 5

# Minimum training panel length, in weeks, required to fit a dedicated model.
MIN_TREND_WEEKS = 60
MIN_SARIMA_WEEKS = 90
