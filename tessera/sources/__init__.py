"""Readers: stored tables, the page fetch log, archived record lines, the live paged API."""
