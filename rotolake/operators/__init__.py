"""Generic table operators used by the league jobs."""
