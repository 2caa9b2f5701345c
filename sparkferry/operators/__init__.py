"""DataFrame-to-DataFrame steps: cleaning, log routing, record identity, graphs, CSV parsing."""
