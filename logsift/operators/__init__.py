"""DataFrame operators: parsing, reports, time buckets, per-server views, estimates."""
