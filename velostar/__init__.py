"""Spark-native star schema for bike-share trips and city weather.

The package turns two cleansed source tables, trips and weather observations,
into staging datasets, five dimensions and two facts, plus the monitoring,
analytics and streaming jobs a data team runs beside the mart.

Layout:

- ``functions``: column expressions (distance, time zones, keys, labels, calendar).
- ``operators``: reusable ``DataFrame -> DataFrame`` steps (quality filters,
  latest-record selection, lookups, rollups, incremental loads, audit stamps).
- ``sources``: checked source readers and the warehouse that stores layers.
- ``plans``: the datasets of the mart and the batch jobs built from them.
- ``streaming``: Structured Streaming versions of the staging and fact loads.
"""

from velostar.config import MartConfig

__all__ = ["MartConfig"]
