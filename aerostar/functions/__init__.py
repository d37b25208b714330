"""Column expressions used across the warehouse jobs.

They stay inside Spark's own expression set, so every use compiles into
whole-stage generated code; none is a Python UDF.
"""

from aerostar.functions.text import trimmed_length
from aerostar.functions.dates import day_key, day_of_month, month_key, month_name, utc_day, year_text
from aerostar.functions.classify import age_band, fare_class, flight_type

__all__ = [
    "trimmed_length", "day_key", "day_of_month", "month_key", "month_name", "utc_day",
    "year_text", "age_band",
    "fare_class", "flight_type",
]
