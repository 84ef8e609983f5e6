"""DataFrame operators: daily series, the star schema model and data-quality checks."""
