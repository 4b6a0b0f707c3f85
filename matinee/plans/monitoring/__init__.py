"""Serving log maintenance and reports on traffic, demand and answer quality."""
