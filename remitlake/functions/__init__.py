"""Column expressions. All use built-in Spark functions, so they run in generated code without UDFs."""
