"""Schema-free table operators: cleaning steps, profiling, global ranking, skew-safe joins, graph walks, defect injection."""
