"""DataFrame-to-DataFrame operators for profiling, scoring, valuation, identity and features."""
