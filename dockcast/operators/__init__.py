"""DataFrame -> DataFrame operators: filters, slot reshaping, features, joins, checks."""
