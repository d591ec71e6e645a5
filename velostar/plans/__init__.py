"""Datasets of the mart and the batch jobs that build and check them."""
