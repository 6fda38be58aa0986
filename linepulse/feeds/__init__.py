"""Feed definitions, one per module, and the logic that converts their responses to raw rows."""
