"""DataFrame operators that Spark lacks, or whose built-in versions run a whole group in one task."""
