"""Defaults shared by all jobs. Jobs take them as arguments and never read the system clock."""

from datetime import date

# Default reporting date for the built-in queries.
AS_OF = date(2024, 6, 30)

# First day of the reporting calendar. Earlier account start dates are clamped to this date.
CALENDAR_START = date(2010, 1, 1)

# Account types in the product catalogue, plus the default for accounts with a missing type.
RETAIL = "uk_retail"
POT = "uk_retail_pot"
JOINT = "uk_retail_joint"
UNASSIGNED = "unassigned"
PRODUCT_TYPES = (RETAIL, POT, JOINT)
ACCEPTED_TYPES = (UNASSIGNED, *PRODUCT_TYPES)
