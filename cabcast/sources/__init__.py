"""Loading landed files, the load ledger, and stored tables."""
