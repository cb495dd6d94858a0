"""Readers and writers: landed tables, feeds, topic records, published messages, keyed sinks."""
