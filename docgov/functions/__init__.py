"""Column functions: built-in Spark expressions that the operators compose."""
