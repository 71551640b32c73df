"""DataFrame -> DataFrame operators: models, checks, screens and reports."""
