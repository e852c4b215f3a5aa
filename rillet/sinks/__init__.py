"""Writers for topics, databases, text folders and batch-keyed tables."""
