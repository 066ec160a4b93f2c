"""Column expressions used by the cleansing and reporting jobs (all JVM-side, no UDFs)."""
