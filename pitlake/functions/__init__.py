"""Column functions composed from Spark built-ins, so they run in the JVM and support both batch and streaming."""
