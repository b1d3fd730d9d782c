"""Column expressions: parsing, text, timestamps, rates and display formats."""
