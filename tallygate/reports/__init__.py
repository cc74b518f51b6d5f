"""Read-only reports on the feeds and the warehouse, implemented as DataFrame transformations."""
