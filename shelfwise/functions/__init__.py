"""Column expressions used across jobs (JVM-side, codegen-friendly)."""
