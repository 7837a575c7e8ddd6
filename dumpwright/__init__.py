"""Spark loader for compressed JSON-lines dumps of forum submissions and comments.

Archives are scanned in parallel, every record is validated against a closed
schema (rejects go to a quarantine table with a reason), the configured
communities are kept, loosely typed fields are normalised and each record id
is loaded once into Parquet or JDBC tables, as a restartable batch job or with
Structured Streaming.
"""

__version__ = "0.1.0"
