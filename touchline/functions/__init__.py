"""Column expressions for parsing text, dates and CSV lines, and for calculations on match results and odds."""
