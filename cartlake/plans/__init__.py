"""Batch jobs that change tables: loads, backfills, repairs and compaction."""
