"""DataFrame-to-DataFrame building blocks: aggregates, filters, joins, Bloom filters, the
similarity join, nesting, ordering and layout, and current-state snapshots."""
