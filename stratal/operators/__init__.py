"""Reusable DataFrame operators; none of them knows about a particular dataset."""
