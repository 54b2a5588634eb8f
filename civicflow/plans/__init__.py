"""Jobs built from the operators: reports, refreshes, checks, models."""
