"""Whole batch jobs, each a function of a session and a tables folder."""
