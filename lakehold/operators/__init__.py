"""DataFrame-to-DataFrame operators: cleaning, keys, snapshots, quality, catalog, reports."""
