"""Column expressions. All run in the JVM, except for user-supplied scorers."""
