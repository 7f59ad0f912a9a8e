"""Credit feature definitions: cleaning rules, derived columns, aggregations and output names."""
