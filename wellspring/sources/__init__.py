"""Declared schemas, readers, sinks and stage checkpoints."""
