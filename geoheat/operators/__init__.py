"""DataFrame-to-DataFrame operators: grid, neighbourhoods, Gi*, range join, dedupe."""
