"""Serving layer: presentation-ready views of the marts for dashboards and BI tools."""
