"""Readers: input tables, API payloads, HTML pages, file listings, HTTP fetches."""
