"""DataFrame operators: record contracts, quality checks, keyed loads, star schema, windows."""
