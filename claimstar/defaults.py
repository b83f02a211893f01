"""Default dates and random seed for jobs.

No job reads the wall clock, so runs are reproducible.
"""

from datetime import date, datetime

# Snapshot date and load time of the source tables.
AS_OF = date(2026, 7, 6)
LOAD_TIME = datetime(2026, 7, 6)

# Snapshot date and load time of ``members_prior`` and ``reference_prior``.
PRIOR_AS_OF = date(2025, 12, 31)
PRIOR_LOAD_TIME = datetime(2025, 12, 31)

# Load time used when ``claim_feed`` is ingested as a single batch.
FEED_LOAD_TIME = datetime(2026, 8, 6)

# Date range for monthly jobs: from the start of business to the end of the last full month.
FIRST_BUSINESS_DAY = date(2022, 1, 1)
LAST_CLOSED_DAY = date(2026, 6, 30)

# Inclusive range of valid service years. Years outside it, such as 2000 or 9999, are placeholders.
VALID_YEAR_RANGE = (2010, 2040)

# Seed for random sampling and model fitting.
SEED = 7

# Last date included in the training data for predictive models.
TRAINING_CUTOFF = date(2025, 12, 31)
