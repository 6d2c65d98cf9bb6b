"""Tests for the library. All records and messages they build are synthetic."""
