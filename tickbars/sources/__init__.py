"""Readers and writers of stored layers and tick topics."""
