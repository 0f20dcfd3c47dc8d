"""Column expressions shared by the operators (text, time, geocoder answers)."""
