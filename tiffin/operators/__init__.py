"""Reusable table operators: cleaning, key checks, facts, scaling, statistics."""
