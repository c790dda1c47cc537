"""DataFrame-to-DataFrame steps of the fare-history pipeline."""
