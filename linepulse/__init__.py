"""Transit reliability analytics on Spark: from landed feed responses to marts and dashboards."""

__version__ = "0.1.0"
