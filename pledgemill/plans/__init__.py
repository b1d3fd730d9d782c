"""End-to-end batch jobs. Each reads from storage, chains operators and saves its result."""
