"""Query plans: each builds one report or table from the project tables."""
