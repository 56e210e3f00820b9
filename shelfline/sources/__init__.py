"""Readers and writers for files, managed tables and relational databases."""
