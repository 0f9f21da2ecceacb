"""Feed sources and table sinks."""
