"""Business logic for each domain, implemented as DataFrame transformations."""
