"""Native column expressions. All of them run in the JVM and support streaming DataFrames."""
