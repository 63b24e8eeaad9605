"""Names and defaults shared by every job.

The values below define the data model: the panel key, the four model
features in training order, the navigation subsystem whose interruptions are
predicted, the label horizon and the tuning grid.
"""

from __future__ import annotations

# Panel key: one row per calendar day and aircraft.
KEY = ("timeid", "aircraftid")

# Model features, in the order the assembler packs them into the vector.
FEATURES = ("Sensor_avg", "flighthours", "flightcycles", "delayedminutes")

# Utilization KPIs taken from the warehouse table.
KPIS = ("flighthours", "flightcycles", "delayedminutes")

# ATA code of the aircraft navigation subsystem, compared as text.
NAV_SUBSYSTEM = "3453"

# A row is positive when an interruption starts on that day or the six after.
HORIZON_DAYS = 7

# Tuning grid: maximum tree depth x minimum rows per node, three folds.
MAX_DEPTHS = (2, 3, 4)
MIN_ROWS_PER_NODE = (14, 17, 20)
NUM_FOLDS = 3

# Share of rows held out for testing, and the seeds of the split and folds.
TEST_FRACTION = 0.2
SPLIT_SEED = 42
FOLD_SEED = 7

# User-facing verdicts for predicted class 1.0 and 0.0.
VERDICT_MAINTENANCE = "Unscheduled maintenance predicted in the next 7 days for that flight."
VERDICT_NO_MAINTENANCE = "No maintenance predicted in the next 7 days for that flight."
