"""Structured Streaming jobs over a landing folder of ad CSV files."""
