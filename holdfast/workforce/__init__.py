"""HR business logic: column semantics and the rules for aligning, cleaning and using employee data."""
