"""Rounding of doubles based on their exact binary value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, signum, when

# At or above this magnitude, doubles lack the precision to resolve hundredths.
_MAX_ROUNDABLE_VALUE = 2.0**45


def round_to_hundredths(value: Column) -> Column:
    """Round to two decimal places with exact ties to even, matching C and Python formatting.

    Spark and Java round the shortest decimal representation, so they treat 2.675 as a tie although
    the double is smaller. A high/low split recovers the rounding error from multiplying by 100.
    """
    scaled = value * 100
    high = value.cast("float").cast("double")
    rounding_error = (high * 100 - scaled) + (value - high) * 100
    is_apparent_tie = F.abs(scaled - rint(scaled)) == 0.5
    rounded = rint(
        when(is_apparent_tie, scaled + signum(rounding_error) / 2).otherwise(scaled)
    )
    return when(F.abs(value) < _MAX_ROUNDABLE_VALUE, rounded / 100).otherwise(value)
