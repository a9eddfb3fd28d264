"""Column expressions shared by the reports. All of them run inside the JVM."""
