"""Shared test utilities: synthetic source views and result comparison."""
