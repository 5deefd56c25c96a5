"""Business rules as column expressions. Nothing here reads data or leaves the JVM."""
