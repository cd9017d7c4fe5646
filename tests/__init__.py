"""Tests for the wagelens library."""
