"""Table storage, source readers and file sinks."""
