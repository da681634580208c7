"""End-to-end jobs: the warehouse load and the reporting run."""
