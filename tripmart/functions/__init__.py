"""Column expressions shared by the operators: months, calendar keys, money."""
