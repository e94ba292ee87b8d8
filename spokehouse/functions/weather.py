"""Weather categories derived from the standard columns produced by `operators.weather`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Temperature band edges in degrees Fahrenheit, and the corresponding labels.
# Lower bounds are exclusive and upper bounds are inclusive.
BAND_EDGES_F = (-100, 32, 50, 65, 80, 200)
BAND_LABELS = ("<32F (freezing)", "32-50F", "50-65F", "65-80F", "80F+")

# Day types in display order.
DAY_TYPES = ("Dry", "Rainy", "Snowy")


def is_plausible_temperature(tavg_f: Column) -> Column:
    """Check whether the temperature falls within any band."""
    return (tavg_f > BAND_EDGES_F[0]) & (tavg_f <= BAND_EDGES_F[-1])


def band_order(tavg_f: Column) -> Column:
    """Return the 1-based temperature band index (coldest first), or null if out of range."""
    band_index = sum((tavg_f > edge).cast("int") for edge in BAND_EDGES_F)
    return F.when(is_plausible_temperature(tavg_f), band_index)


def band_label(band_index: Column) -> Column:
    """Return the label for a 1-based band index."""
    return F.element_at(F.lit(list(BAND_LABELS)), band_index)


def day_type(is_rainy: Column, is_snowy: Column) -> Column:
    """Classify a day as Snowy, Rainy or Dry, in that order of precedence. Returns null if either flag is null."""
    dry, rainy, snowy = DAY_TYPES
    label = F.when(is_snowy, snowy).when(is_rainy, rainy).otherwise(dry)
    return F.when(is_rainy.isNotNull() & is_snowy.isNotNull(), label)
