"""DataFrame operators: cleaning, reshaping, keys, checks, models, marts and reports."""
