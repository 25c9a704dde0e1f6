"""DataFrame-to-DataFrame operators of the transaction report and its analyses."""
