"""Reusable DataFrame transformations used to build the jobs in :mod:`duebook.plans`."""
