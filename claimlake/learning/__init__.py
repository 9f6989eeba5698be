"""Models that score claims, stays, patients and facilities."""
