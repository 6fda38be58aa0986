"""End-to-end jobs that read and update a warehouse. Each can be safely interrupted and rerun."""
