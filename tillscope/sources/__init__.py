"""Data sources and sinks: schemas, readers, CSV I/O and the warehouse."""
