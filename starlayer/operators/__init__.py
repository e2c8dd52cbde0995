"""General DataFrame operators used by the league plans."""
