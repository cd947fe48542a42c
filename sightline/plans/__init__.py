"""End-to-end plans: the ranking, its job, and the reports built around it."""
