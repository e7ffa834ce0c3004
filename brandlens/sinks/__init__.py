"""Writers: topics, the sentiment history table, outboxes and dead-letter tables.

Every writer is idempotent per batch: it owns a partition named by the batch
id and overwrites only that partition, so a retried batch replaces its own
earlier attempt instead of adding to it.
"""
