"""Jobs: each reads landed tables from a data folder and composes operators into one plan."""
