"""Plans over the stored tables: named queries, the table store, and the batch jobs."""
