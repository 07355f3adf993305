"""isotherm: PySpark jobs for delimited temperature readings by city.

Reads by-city CSV files under explicit ingestion policies (strict, permissive,
lenient, zero-fill, drop-missing), computes per-(City, Country) maxima, means
and bags, and writes JSON lines, CSV or a keyed table, in batch or streaming.
"""

from isotherm import functions, operators, plans, schema, sinks, sources, streaming

__all__ = ["functions", "operators", "plans", "schema", "sinks", "sources", "streaming"]
