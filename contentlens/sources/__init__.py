"""Raw export scans and table sinks."""
