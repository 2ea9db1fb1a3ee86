"""Native column expressions. All run in the JVM and never raise on invalid values."""
