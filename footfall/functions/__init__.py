"""Column expressions. All use only built-in Spark functions and return null for input they cannot parse."""
