"""Analyses of cost, care, medication, providers and billing."""
