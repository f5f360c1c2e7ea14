"""Readers and writers for delivery files and exports."""
