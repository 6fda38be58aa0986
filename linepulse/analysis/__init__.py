"""Analyses of the append-only history that are not covered by the marts."""
