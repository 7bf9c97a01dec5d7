"""Readers and writers: landed tables, feed payloads, pixel grids and snapshots."""
