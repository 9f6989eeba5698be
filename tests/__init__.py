"""Tests for the claims lakehouse."""
