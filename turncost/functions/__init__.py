"""Column expressions shared by the jobs: geometry, text parsing and time."""
