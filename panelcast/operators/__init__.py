"""Reusable DataFrame operators over keyed monthly panels."""
