"""Column expressions. Every function maps columns to a column and runs entirely in the JVM."""
