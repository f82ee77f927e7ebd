"""Batch runs that rebuild and publish outputs."""
