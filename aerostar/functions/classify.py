"""Classifiers that turn measures into dimension keys.

Each returns NULL when its input is NULL (no ``otherwise`` fallback), so an
unknown measure never lands in a band by default.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fare classes by paid amount relative to the flight's fare.
FIRST_CLASS, BUSINESS_CLASS, ECONOMY_CLASS = "C1", "C2", "C3"
# Flight types by comparing the two airports' countries.
DOMESTIC, INTERNATIONAL = "F1", "F2"
# Passenger types by age.
CHILDREN, TEENAGER, ADULT, ELDER = "P1", "P2", "P3", "P4"


def fare_class(paid: Column, fare: Column) -> Column:
    """'C3' when paid < 1.5 x fare, else 'C2' when paid < 2 x fare, else 'C1'.

    The multipliers are decimal literals, so amounts exactly on a boundary
    fall in the higher class. The checks run from economy upwards because,
    for a negative fare, a ticket can satisfy both the first-class and the
    economy condition, and economy is the class that applies.
    """
    return (F.when(paid < F.lit(Decimal("1.5")) * fare, F.lit(ECONOMY_CLASS))
             .when(paid < F.lit(Decimal("2")) * fare, F.lit(BUSINESS_CLASS))
             .when(paid >= F.lit(Decimal("2")) * fare, F.lit(FIRST_CLASS)))


def flight_type(source_country: Column, dest_country: Column) -> Column:
    """'F1' when both countries are equal (exact text), 'F2' when they differ."""
    return (F.when(source_country == dest_country, F.lit(DOMESTIC))
             .when(source_country != dest_country, F.lit(INTERNATIONAL)))


def age_band(age: Column) -> Column:
    """'P1' under 11, 'P2' 11 to 17, 'P3' 18 to 60, 'P4' over 60.

    Bands are closed on both ends, so a fractional age strictly between 17
    and 18 gets no band.
    """
    return (F.when(age < 11, F.lit(CHILDREN))
             .when((age >= 11) & (age <= 17), F.lit(TEENAGER))
             .when((age >= 18) & (age <= 60), F.lit(ADULT))
             .when(age > 60, F.lit(ELDER)))
