"""Identity resolution: find the customer numbers that belong to the same person."""
