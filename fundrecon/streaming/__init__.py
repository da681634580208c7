"""Structured Streaming jobs: month-end prices, price breaks and position-file
loading kept current as input lands.

Each job writes its micro-batch results append-only, tagged with the batch id,
into a Parquet table; readers take, per key, the rows of the newest batch
("latest wins"). A replayed micro-batch after a restart rewrites nothing that
is already committed, so restarts neither lose nor double rows.
"""
