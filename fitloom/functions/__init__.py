"""Stateless column expressions and Arrow helpers."""
