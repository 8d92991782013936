"""Column expressions for money, time, JSON payloads and event fields."""
