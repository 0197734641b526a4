"""Read-only dashboard reports, implemented as DataFrame transformations."""
