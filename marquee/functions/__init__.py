"""Column expressions (JVM-side) and the small per-token helpers of text analysis."""
