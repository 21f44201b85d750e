"""DataFrame operators: inspection, aggregation, windows, de-duplication,
feature preparation, models and evaluation."""
