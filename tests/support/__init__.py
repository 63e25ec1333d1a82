"""Shared test utilities: edge-case input rows, pure-Python reference implementations and row comparison."""
