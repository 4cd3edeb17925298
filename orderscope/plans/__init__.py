"""Jobs that persist their results: loads, rebuilds, publications, merges and the full refresh."""
