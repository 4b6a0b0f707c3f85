"""Jobs that build the film catalog and run data quality checks on its inputs and outputs."""
