"""Column expressions that define the business metrics. None of them use Python UDFs."""
