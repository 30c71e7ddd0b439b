"""Column expressions. Every function takes and returns ``pyspark.sql.Column`` and runs inside the JVM."""
