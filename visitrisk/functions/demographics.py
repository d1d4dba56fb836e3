"""Column expressions for the sex and age features."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when, year

# Inclusive upper bound of each age band in the cohort summary; older patients are in OLDEST_BAND.
AGE_BANDS = {24: "18-24", 34: "25-34", 49: "35-49", 64: "50-64"}
OLDEST_BAND = "65+"


def male_flag(gender_col: str) -> Column:
    """Return 1 if the gender is exactly ``MALE`` and 0 for any other value, including null."""
    return col(gender_col).eqNullSafe("MALE").cast("bigint")


def age_at_visit(visit_start_col: str, birth_year_col: str = "year_of_birth") -> Column:
    """Compute age in calendar years, since only the year of birth is recorded."""
    return year(visit_start_col).cast("bigint") - col(birth_year_col)


def age_band(age_col: str) -> Column:
    bands = [when(col(age_col) <= max_age, band) for max_age, band in AGE_BANDS.items()]
    return coalesce(*bands, lit(OLDEST_BAND))
