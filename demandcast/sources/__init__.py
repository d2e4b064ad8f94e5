"""Data sources and sinks: declared schemas, readers and result stores."""
