"""DataFrame operators: ordering, keyed scans, frames, windows, ranking, patterns."""
