"""Column expressions shared by the operators: exact ratios, text cleaning, calendars."""
