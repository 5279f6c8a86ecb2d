"""Parsing, sessions, reports, approximate reports and audits as DataFrame operators."""
