"""DataFrame -> DataFrame operators of the warehouse: joins, valuation, merges, metrics and reads."""
