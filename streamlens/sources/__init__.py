"""Readers for stored tables, message topics, generators and text logs."""
