"""Column expressions: trimming and blank tests, the lookup test, metadata
extraction and Avro encoding, all as built-in Spark expressions."""
