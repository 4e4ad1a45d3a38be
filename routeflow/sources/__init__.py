"""Readers and writers: input tables, topics, the sharded log and keyed tables."""
