"""Multi-step plans built from the operators: summaries, reports, warehouse and publication."""
