"""Data quality: declared model checks, feed validators and raw history audits."""
