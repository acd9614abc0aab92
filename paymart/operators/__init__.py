"""DataFrame-to-DataFrame operators: cleaning, warehouse, quality checks and reports."""
