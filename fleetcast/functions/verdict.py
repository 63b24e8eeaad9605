"""The user-facing maintenance verdict for a predicted class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetcast.config import VERDICT_MAINTENANCE, VERDICT_NO_MAINTENANCE


def verdict(prediction: Column | str) -> Column:
    """Verdict text for prediction 1.0 or 0.0; NULL for anything else."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.when(p == 1.0, F.lit(VERDICT_MAINTENANCE)).when(
        p == 0.0, F.lit(VERDICT_NO_MAINTENANCE)
    )
