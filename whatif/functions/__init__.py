"""Column expressions. All are native Spark SQL, so they run entirely in the JVM."""
