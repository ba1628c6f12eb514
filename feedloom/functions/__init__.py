"""Column expressions shared by the feed jobs (all JVM-side built-ins)."""
