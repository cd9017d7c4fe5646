"""Column expressions for parsing job cards. All use built-in Spark functions, so they run inside the JVM."""
