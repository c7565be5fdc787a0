"""Reading and writing: declared schemas, rate documents, stored tables and report files."""
