"""Parameter values for the predefined queries. The underlying jobs accept all of these as arguments."""

from datetime import date

REPORT_START = date(2023, 7, 15)
REPORT_END = date(2024, 5, 10)

# As-of date for age calculations, and partition date for ingested rows.
RUN_DATE = date(2024, 6, 15)

# Arrival date range for reports on newly landed files.
LANDING_START = date(2024, 5, 31)
LANDING_END = date(2024, 6, 12)

# Exclusive training cutoffs for the diagnosis and service, return visit, and volume models, respectively.
HOLDOUT_START = date(2024, 4, 1)
SCORING_START = date(2024, 3, 1)
FORECAST_START = date(2024, 5, 4)

# Patients last seen before this date are archived.
RETENTION_CUTOFF = date(2023, 12, 1)

TRACED_DIAGNOSIS = "Quorvane fever"
AUDIT_SEED = 7
