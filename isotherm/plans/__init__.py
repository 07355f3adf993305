"""Composed jobs: ingestion policies, file jobs with sinks, and queries over typed tables."""

from isotherm.plans import jobs, policies, typed

__all__ = ["jobs", "policies", "typed"]
