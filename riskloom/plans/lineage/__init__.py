"""Table lineage, job health monitoring and a data mart that emits lineage events."""
