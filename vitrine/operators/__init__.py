"""DataFrame -> DataFrame steps of the cleaning jobs, the data-quality checks and the reports."""
