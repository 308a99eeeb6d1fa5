"""Column expressions shared by the jobs. All are native Spark expressions (no Python UDFs),
so they stay inside whole-stage code generation."""
