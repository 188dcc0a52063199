"""Table scans with declared schemas, landed-document parsers and sinks."""
