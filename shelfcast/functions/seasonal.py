"""The seasonal curve defined by a series' stored amplitude and phase."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, datediff, lit, rint, sin

# Reference date of the curve (t = 0).
EPOCH = "2000-01-01"


def seasonal_level(
    day: Column | str, amp_col: str = "amp", phase_col: str = "phase"
) -> Column:
    """Compute `amp * |sin(t - phase) + cos(t^3)|` in whole units, where t is days since `EPOCH`.

    Rounds half to even. Returns null if the level is NaN or overflows an int.
    """
    t = datediff(day, lit(EPOCH).cast("date")).cast("double")
    wave = sin(t - col(phase_col)) + cos(t * t * t)
    return rint(col(amp_col) * F.abs(wave)).try_cast("int")
