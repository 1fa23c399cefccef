"""Writers: replay-safe fact tables and versioned dimension tables."""

from skyglow.sinks.tables import finished_batches, read_facts, write_facts, write_new_version

__all__ = ["finished_batches", "read_facts", "write_facts", "write_new_version"]
