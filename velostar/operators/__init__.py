"""Reusable ``DataFrame -> DataFrame`` steps of the mart."""
