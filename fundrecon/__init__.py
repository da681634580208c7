"""fundrecon: investment-fund reporting on Spark.

Loads monthly fund position files, reconciles reported prices with reference
price feeds, ranks funds by realised profit and loss, exports reports and
analyses job-step dependency tables. Every operator is a DataFrame-to-DataFrame
function; the ``run_*`` functions bind them to a folder of Parquet tables.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
