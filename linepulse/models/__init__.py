"""The staging and mart models, defined as DataFrame transformations."""
