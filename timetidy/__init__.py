"""timetidy: Spark jobs for cleaning time data in delivered flight files and sensor telemetry.

Subpackages:

- ``functions``: column expressions (clock parsing, date building, rounding, hashing draws).
- ``operators``: table operators (column rewrites, time grids, bounded running sums, graphs).
- ``sources``: CSV and JSON-array readers and writers, and the raw-line CSV parser.
- ``plans``: the jobs themselves, one function per report or export, reading a folder of tables.
- ``streaming``: Structured Streaming versions of the ingest and telemetry jobs.
"""

__version__ = "0.1.0"
