"""Batch jobs on a store. Each commits atomically and is safe to rerun after an interruption."""
