"""Column expressions shared by all jobs, evaluated entirely in the JVM."""
