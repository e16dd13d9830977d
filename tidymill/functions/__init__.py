"""Column expressions for parsing raw text. All use built-in Spark functions and are safe in ANSI mode."""
