"""Incremental maintenance of gold and the quality report as report rows stream in."""
