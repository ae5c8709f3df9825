"""Column expressions that parse and recode single values."""
