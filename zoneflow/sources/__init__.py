"""Readers and decoders: position messages, feed snapshots and the zone catalogue."""
