"""Pluggable embedding and chat models, with offline implementations of both."""
