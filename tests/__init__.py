"""Test suite for trialframe."""
