"""Analyses of the monthly series in a loaded mart."""
