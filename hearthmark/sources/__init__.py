"""Utilities for reading inputs, publishing results and staging intermediate data on shared storage."""
