"""DataFrame operators over the sales ledger and the metric tables derived from it."""
