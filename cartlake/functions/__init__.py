"""Column expressions: per-row logic that stays inside the JVM."""
