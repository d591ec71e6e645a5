"""Checked source readers and the layered warehouse the mart is stored in."""

from velostar.sources.readers import SchemaMismatch, read_checked, read_trips, read_weather

__all__ = ["SchemaMismatch", "read_checked", "read_trips", "read_weather"]
