"""DataFrame operators: quotes, reconciliation, price breaks, fund performance,
position checks and job-step dependency analytics."""
