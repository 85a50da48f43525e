"""Business logic as DataFrame transformations. None of them reads the system clock."""
