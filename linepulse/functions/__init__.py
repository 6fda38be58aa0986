"""Column expressions shared by all layers. They use only Spark built-ins, with no Python UDFs."""
