"""Row-level rating rules as native column expressions, all evaluated in the JVM."""
