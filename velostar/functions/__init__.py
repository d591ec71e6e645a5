"""Column expressions used by the operators; all are built-in Spark functions."""
from velostar.functions.geo import haversine_km
from velostar.functions.keys import composite_key, text_key
from velostar.functions.labels import dim_user_type_form, fact_user_type_form, weather_condition
from velostar.functions.timezones import run_ts_literal, to_local

__all__ = [
    "composite_key",
    "dim_user_type_form",
    "fact_user_type_form",
    "haversine_km",
    "run_ts_literal",
    "text_key",
    "to_local",
    "weather_condition",
]
