"""Input schemas, table readers, and validation of raw CSV lines and JSON messages."""
